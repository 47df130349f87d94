import pytest

from netsift.plans import capture_queries
from netsift.plans.capture_queries import PacketPreparation, flows_per_capture, incremental_capture_ingest
from netsift.sources.tables import read_table


def counts(ingested) -> dict:
    return {r.capture_id: (r.packets, r.flows) for r in ingested.collect()}


def test_stop_resume_and_rerun(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = counts(incremental_capture_ingest(spark, odd_dir, out, max_captures=1))
    assert len(first) == 1
    resumed, again = (counts(incremental_capture_ingest(spark, odd_dir, out)) for _ in range(2))
    assert resumed == again and first.items() <= resumed.items()
    prep = PacketPreparation(spark, odd_dir)
    flows = {r.capture_id: r.flows for r in flows_per_capture(prep.flows, prep.captures).collect()}
    packets = {r.capture_id: r["count"] for r in prep.packets.groupBy("capture_id").count().collect()}
    assert resumed == {c: (packets.get(c, 0), flows[c]) for c in flows}


def test_capture_that_arrives_after_a_run_stopped_halfway(spark, odd_dir, tmp_path, monkeypatch):
    tables, late = tmp_path / "tables", tmp_path / "all"
    captures = read_table(spark, odd_dir, "captures")
    ids = sorted(r.capture_id for r in capture_queries.scan_capture_files(captures).collect())[:3]
    for folder, wanted in ((tables, [ids[0], ids[2]]), (late, ids)):
        captures.filter(captures.capture_id.isin(wanted)).write.parquet(str(folder / "captures.parquet"))
        read_table(spark, odd_dir, "packets").write.parquet(str(folder / "packets.parquet"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(capture_queries, "record_run", stop)
        incremental_capture_ingest(spark, str(tables), str(tmp_path / "out"))
    got = counts(incremental_capture_ingest(spark, str(late), str(tmp_path / "out")))
    assert got == counts(incremental_capture_ingest(spark, str(late), str(tmp_path / "fresh"))) and set(got) == set(ids)
    assert all(packets > 0 for packets, _ in got.values())


def test_nothing_to_ingest(spark, odd_dir, tmp_path):
    assert incremental_capture_ingest(spark, odd_dir, str(tmp_path), max_captures=0).collect() == []
