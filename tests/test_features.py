"""Derived features of three flows, worked out by hand."""

import pytest

from netsift.operators.features import FAMILIES, add_features

THRESHOLDS = {
    "packets_q05": 3.0, "packets_q10": 5.0, "packets_q95": 100.0, "duration_q05": 10.0, "piat_q05": 1.0,
    "bytes_q95": 10_000.0, "fan_in_dst_q95": 20.0, "fan_out_dst_q95": 30.0,
}

RAW = ("src_ip_class string, dst_ip_class string, protocol int, dst_port int, protocol_bucket int, bidirectional_packets long, "
       "bidirectional_duration_ms long, bidirectional_mean_piat_ms double, bidirectional_bytes long, fan_in_dst long, fan_out_dst long")
SCORES = {
    "fan_in_src": 2.0, "fan_out_src": 4.0, "fan_in_dst": 1.0, "fan_out_dst": 3.0,
    "bidirectional_stddev_piat_ms": 3.0, "bidirectional_mean_piat_ms": 4.0, "src2dst_mean_piat_ms": 6.0, "dst2src_mean_piat_ms": 2.0,
    "bidirectional_packets": 8.0, "bidirectional_duration_ms": 2.0, "bidirectional_bytes": 24.0,
    "bidirectional_stddev_ps": 1.0, "bidirectional_mean_ps": 2.0, "src2dst_mean_ps": 10.0, "dst2src_mean_ps": 5.0,
}
RATIOS = {
    "fan_ratio_src": 2.0, "fan_ratio_dst": 3.0, "fan_total_src": 6.0, "fan_total_dst": 4.0,
    "connection_asymmetry": 2.0, "connection_intensity": 24.0,
    "piat_ratio_src2dst": 3.0, "piat_ratio_stddev": 0.75, "timing_regularity": 0.25, "burst_factor": 4.0,
    "ps_ratio_src2dst": 2.0, "ps_variation_ratio": 0.5, "flow_efficiency": 3.0, "flow_regularity": 0.5,
}
FLAGS = ["ip_class_mismatch", "potential_broadcast_attack", "suspicious_port_protocol", "protocol_anomaly",
         "potential_scan", "potential_ddos", "potential_exfiltration"]


def features(spark, raw: tuple, scores: dict) -> dict:
    schema = RAW + "".join(f", z_{name} double" for name in scores)
    rows = spark.createDataFrame([(*raw, *scores.values())], schema)
    return add_features(rows, THRESHOLDS).first().asDict()


def test_every_feature_is_checked(spark):
    named = {name for family in FAMILIES.values() for name in family(THRESHOLDS)}
    assert named == {*RATIOS, *FLAGS}


def test_short_probe_from_class_a_to_class_c(spark):
    got = features(spark, ("Class A", "Class C", 17, 53, 17, 2, 5, 50.0, 100, 5, 31), SCORES)
    assert {name: got[name] for name in RATIOS} == pytest.approx(RATIOS, rel=1e-6)
    assert [name for name in FLAGS if got[name]] == ["ip_class_mismatch", "suspicious_port_protocol", "potential_scan"]


def test_flood_of_a_multicast_group(spark):
    one_sided = SCORES | {"dst2src_mean_ps": 0.5}
    got = features(spark, ("Class A", "Class D (multicast)", 6, 443, 1, 101, 10, 0.5, 10_001, 21, 31), one_sided)
    assert got["ps_ratio_src2dst"] == pytest.approx(10.0 / (0.5 + 1e-6))  # Ratios add a millionth to the divisor.
    assert [name for name in FLAGS if got[name]] == [
        "potential_broadcast_attack", "protocol_anomaly", "potential_ddos", "potential_exfiltration"]


def test_values_at_the_thresholds_and_missing_scores(spark):
    got = features(spark, (None, "Class D (multicast)", 17, 1024, 6, 100, 10, 1.0, 10_000, 20, 30), dict.fromkeys(SCORES))
    assert not any(got[name] for name in FLAGS)
    assert all(got[name] is None for name in RATIOS)
