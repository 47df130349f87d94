"""Whole jobs over the stored tables, against plain computations on their rows."""

import numpy as np

from netsift.operators.encoding import decode_labels, encode_labels, fit_label_codes, label_coding
from netsift.operators.splits import split_and_folds
from netsift.plans.capture_queries import flow_sessions_job, label_captured_flows_job, normalize_packets_job
from netsift.plans.flow_queries import load_truth, raw_value_features_job
from netsift.plans.model_queries import ModelInputs, decode_application_codes_job, encode_application_codes_job
from netsift.plans.prepare import FlowPreparation


def test_captures_to_labeled_flows(spark, small_dir):
    got = label_captured_flows_job(spark, small_dir).toPandas()
    key = ["capture_id", "first_packet_no"]
    sessions = flow_sessions_job(spark, small_dir).toPandas()
    assert sorted(map(tuple, got[key].to_numpy())) == sorted(map(tuple, sessions[key].to_numpy()))
    assert got.bidirectional_packets.sum() == normalize_packets_job(spark, small_dir).count()
    assert (got.fan_out_src >= 1).all() and (got.fan_in_dst >= 1).all()
    truth = load_truth(spark, small_dir).toPandas()
    for f in got.itertuples():
        same = truth[(truth.src_port == f.src_port) & (truth.dst_port == f.dst_port) & (truth.protocol == f.protocol)]
        hit = (same.first_timestamp_ms <= f.bidirectional_last_seen_ms) & (same.last_timestamp_ms >= f.bidirectional_first_seen_ms)
        assert f.label == int(hit.any())


def test_ratios_of_raw_values(spark, small_dir):
    got = raw_value_features_job(spark, small_dir).toPandas().set_index("flow_id")
    raw = FlowPreparation(spark, small_dir, with_labels=False).enriched.toPandas().set_index("flow_id").loc[got.index]
    e = 1e-6
    assert np.allclose(got.fan_ratio_src, raw.fan_out_src / (raw.fan_in_src + e))
    assert np.allclose(got.connection_intensity, (raw.fan_in_src + raw.fan_out_src) * (raw.fan_in_dst + raw.fan_out_dst))
    regularity = 1 - raw.bidirectional_stddev_piat_ms / (raw.bidirectional_mean_piat_ms + e)
    assert np.allclose(got.timing_regularity.astype(float), regularity.astype(float), equal_nan=True)
    large = raw.bidirectional_bytes > raw.bidirectional_bytes.quantile(0.95)
    assert (got.potential_exfiltration == (large & (raw.dst2src_mean_ps < 0.1 * raw.src2dst_mean_ps)).astype(int)).all()


def test_names_come_back_from_their_codes(spark):
    train = spark.createDataFrame([("HTTP",), ("DNS",), ("http",), ("DNS",)], "app string")
    model = fit_label_codes(train, "app", "code")
    coded = encode_labels(spark.createDataFrame([(1, "http"), (2, "SSH"), (3, "HTTP")], "id int, app string"), model).drop("app")
    assert {tuple(r) for r in coded.collect()} == {(1, 2), (2, 3), (3, 1)}
    named = decode_labels(coded, label_coding(spark, model), "code", "app")
    assert {(r.id, r.app) for r in named.collect()} == {(1, "http"), (2, None), (3, "HTTP")}


def test_every_coded_flow_is_decoded(spark, small_dir):
    coded = {r.flow_id: r for r in encode_application_codes_job(spark, small_dir).collect()}
    decoded = decode_application_codes_job(spark, small_dir).collect()
    unseen = max(r.app_code for r in coded.values())
    assert len(decoded) == len(coded)
    for r in decoded:
        assert r.app_code == coded[r.flow_id].app_code and r.app in (coded[r.flow_id].app, None if r.app_code == unseen else coded[r.flow_id].app)


def test_splits_reach_the_model_input_without_a_shuffle_of_their_own(spark, small_dir, tmp_path, capsys):
    inputs = ModelInputs(spark, small_dir, str(tmp_path / "work"))
    table = inputs.table
    expected = split_and_folds(table.select("flow_id", "label"))
    assert table.select(expected.columns).exceptAll(expected).count() == 0
    inputs.prep.model_matrix(["split", "fold"]).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert {p.name for p in (tmp_path / "work").iterdir()} == {"endpoints", "labeled", "model_input"}


def test_an_application_is_written_once_and_alone(spark):
    inputs = ModelInputs(spark, "", stored=False)
    inputs.__dict__["table"] = spark.createDataFrame([(1, "HTTP"), (2, " http"), (3, "DNS"), (4, None)], "flow_id long, application_name string")
    rows = inputs.application("HTTP")
    assert rows is inputs.application("HTTP") and {r.flow_id for r in spark.read.parquet(*rows.inputFiles()).collect()} == {1, 2}
