import numpy as np
import pandas as pd

from netsift.plans.capture_queries import PacketPreparation
from netsift.schemas import PACKET_RECORD_SCHEMA
from netsift.sources.captures import scan_capture_files
from netsift.sources.tables import read_table
from netsift.streaming.packets import cut_flows, start_flow_assembly_stream, wait_for_all_flows


def plain_cuts(times, idle, active):
    """First packet and number of packets of each flow, packet by packet."""
    flows = []
    for i, t in enumerate(times):
        if not flows or t - times[i - 1] >= idle or t - times[flows[-1][0]] >= active:
            flows.append([i, 0])
        flows[-1][1] += 1
    return flows


def test_cuts_do_not_depend_on_when_packets_come():
    draw = np.random.default_rng(2)
    for _ in range(200):
        times = np.sort(draw.integers(0, 400, draw.integers(1, 40)))
        packets = pd.DataFrame({"ts_ms": times, "packet_no": range(len(times)), "size": 1, "_from_a": draw.random(len(times)) < 0.5})
        part = draw.integers(0, len(times) + 1)
        first, current = cut_flows(packets[:part], None, 30, 60)
        rest, current = cut_flows(packets[part:], current, 30, 60)
        found = [*first, *rest, current]
        assert [[f["packet_no"], f["packets"]] for f in found] == plain_cuts(times, 30, 60)
        assert all(f["forward"] >= 1 and f["bytes"] == f["packets"] for f in found)


def test_streamed_flows_equal_batch_flows_after_a_restart(spark, odd_dir, tmp_path):
    packets, captures = read_table(spark, odd_dir, "packets"), read_table(spark, odd_dir, "captures")
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    middle = packets.count() // (2 * packets.select("capture_id").distinct().count())
    packets.filter(packets.packet_no <= middle).write.parquet(landing)
    start_flow_assembly_stream(spark, landing, scan_capture_files(captures), out, checkpoint, silence_ms=1_000, once=True).awaitTermination()
    packets.filter(packets.packet_no > middle).write.mode("append").parquet(landing)
    query = start_flow_assembly_stream(spark, landing, scan_capture_files(captures), out, checkpoint, silence_ms=1_000)
    wait_for_all_flows(query)
    query.stop()
    found = spark.read.parquet(out)
    expected = PacketPreparation(spark, odd_dir).flows.select(*found.columns)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0


def test_conversations_share_few_states(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    packets = spark.range(200).selectExpr(
        "1L AS capture_id", "id AS packet_no", "timestamp_millis(id) AS ts", "2048 AS eth_type", "'10.0.0.1' AS src_ip", "'10.0.0.2' AS dst_ip",
        "CAST(1000 + id % 50 AS int) AS src_port", "80 AS dst_port", "6 AS protocol", "60 AS size",
    )
    packets.select(*[packets[f.name].cast(f.dataType) for f in PACKET_RECORD_SCHEMA if f.name in packets.columns]).write.parquet(landing)
    query = start_flow_assembly_stream(spark, landing, packets.select("capture_id").distinct(), out, checkpoint, once=True, groups=3)
    query.awaitTermination()
    assert 0 < sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) <= 3
