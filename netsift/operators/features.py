"""The 21 derived features and the rule-based detectors.

Ratio families read z-scored inputs (``z_<column>``), as the feature table is
defined on standardized values; the rules compare raw values with whole-table
quantile thresholds, which is the same test as comparing z-scores with
quantiles of z-scores but free of rounding at ties.  All features are one
projection over the flow table: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.columns import flag, protocol_anomaly, ratio
from netsift.operators.quantiles import approx_quantiles, exact_quantiles
from netsift.schemas import MODEL_FEATURES, ONE_HOT_COLUMNS, STANDARDIZED_COLUMNS

# Threshold name -> (raw column, probability) used by the rule-based detectors.
THRESHOLD_SPECS = {
    "packets_q05": ("bidirectional_packets", 0.05),
    "packets_q10": ("bidirectional_packets", 0.10),
    "packets_q95": ("bidirectional_packets", 0.95),
    "duration_q05": ("bidirectional_duration_ms", 0.05),
    "piat_q05": ("bidirectional_mean_piat_ms", 0.05),
    "bytes_q95": ("bidirectional_bytes", 0.95),
    "fan_in_dst_q95": ("fan_in_dst", 0.95),
    "fan_out_dst_q95": ("fan_out_dst", 0.95),
}


def quantile_thresholds(df: DataFrame, exact: bool = True, accuracy: int = 10_000) -> dict[str, float | None]:
    """The eight thresholds over ``df`` (raw values), exact or from a sketch."""
    if exact:
        return exact_quantiles(df, THRESHOLD_SPECS, accuracy=accuracy)
    return approx_quantiles(df, THRESHOLD_SPECS, accuracy=accuracy)


def thresholds_frame(spark, thresholds: dict[str, float | None]) -> DataFrame:
    schema = ", ".join(f"{k} double" for k in THRESHOLD_SPECS)
    return spark.createDataFrame([tuple(thresholds[k] for k in THRESHOLD_SPECS)], schema)


def _z(c: str) -> Column:
    return F.col(f"z_{c}")


def _above(c: str, t: float | None) -> Column:
    return F.lit(False) if t is None else F.col(c) > F.lit(t)


def _below(c: str, t: float | None) -> Column:
    return F.lit(False) if t is None else F.col(c) < F.lit(t)


def connection_features(th: dict) -> dict[str, Column]:
    fan_total_src = _z("fan_in_src") + _z("fan_out_src")
    fan_total_dst = _z("fan_in_dst") + _z("fan_out_dst")
    return {
        "fan_ratio_src": ratio(_z("fan_out_src"), _z("fan_in_src")),
        "fan_ratio_dst": ratio(_z("fan_out_dst"), _z("fan_in_dst")),
        "fan_total_src": fan_total_src,
        "fan_total_dst": fan_total_dst,
        "connection_asymmetry": F.abs(fan_total_src - fan_total_dst),
        "connection_intensity": fan_total_src * fan_total_dst,
        "ip_class_mismatch": flag(
            ((F.col("src_ip_class") == "Class A") & (F.col("dst_ip_class") == "Class C"))
            | ((F.col("src_ip_class") == "Class C") & (F.col("dst_ip_class") == "Class A"))
        ),
        "potential_broadcast_attack": flag(
            (F.col("dst_ip_class") == "Class D (multicast)") & _above("bidirectional_packets", th["packets_q95"])
        ),
    }


def timing_features(th: dict) -> dict[str, Column]:
    stddev_ratio = ratio(_z("bidirectional_stddev_piat_ms"), _z("bidirectional_mean_piat_ms"))
    return {
        "piat_ratio_src2dst": ratio(_z("src2dst_mean_piat_ms"), _z("dst2src_mean_piat_ms")),
        "piat_ratio_stddev": stddev_ratio,
        "timing_regularity": F.lit(1.0) - stddev_ratio,
        "burst_factor": ratio(_z("bidirectional_packets"), _z("bidirectional_duration_ms")),
    }


def protocol_features(th: dict) -> dict[str, Column]:
    return {
        "suspicious_port_protocol": flag(
            (F.col("protocol") == 17)
            & F.col("dst_port").between(0, 1023)
            & _below("bidirectional_packets", th["packets_q10"])
        ),
        "protocol_anomaly": protocol_anomaly("protocol_bucket"),
    }


def packet_features(th: dict) -> dict[str, Column]:
    variation = ratio(_z("bidirectional_stddev_ps"), _z("bidirectional_mean_ps"))
    return {
        "ps_ratio_src2dst": ratio(_z("src2dst_mean_ps"), _z("dst2src_mean_ps")),
        "ps_variation_ratio": variation,
        "flow_efficiency": ratio(_z("bidirectional_bytes"), _z("bidirectional_packets")),
        "flow_regularity": F.lit(1.0) - variation,
    }


def behavioral_features(th: dict, scan_fan_column: str = "fan_out_dst") -> dict[str, Column]:
    """Scan, flood and exfiltration rules.

    The scan rule tests the destination's fan-out by default, as the feature
    definition has it; ``scan_fan_column`` selects another fan column.
    """
    fan_threshold = th["fan_out_dst_q95"] if scan_fan_column == "fan_out_dst" else th.get(f"{scan_fan_column}_q95")
    return {
        "potential_scan": flag(
            _above(scan_fan_column, fan_threshold)
            & _below("bidirectional_packets", th["packets_q05"])
            & _below("bidirectional_duration_ms", th["duration_q05"])
        ),
        "potential_ddos": flag(
            _above("fan_in_dst", th["fan_in_dst_q95"])
            & _above("bidirectional_packets", th["packets_q95"])
            & _below("bidirectional_mean_piat_ms", th["piat_q05"])
        ),
        "potential_exfiltration": flag(
            _above("bidirectional_bytes", th["bytes_q95"])
            & (_z("dst2src_mean_ps") < F.lit(0.1) * _z("src2dst_mean_ps"))
        ),
    }


FAMILIES = {
    "connection": connection_features,
    "timing": timing_features,
    "protocol": protocol_features,
    "packet": packet_features,
    "behavioral": behavioral_features,
}


def add_features(df: DataFrame, thresholds: dict, families=tuple(FAMILIES)) -> DataFrame:
    """Append the derived feature columns of the chosen families in one projection."""
    cols: dict[str, Column] = {}
    for fam in families:
        cols.update(FAMILIES[fam](thresholds))
    return df.withColumns(cols)


def with_raw_basis(df: DataFrame) -> DataFrame:
    """``df`` with its raw values in place of z-scores, for features on raw values."""
    return df.withColumns({f"z_{c}": F.col(c).cast("double") for c in STANDARDIZED_COLUMNS})


def model_feature_columns(df: DataFrame, features: list[str] = MODEL_FEATURES) -> list[Column]:
    """Model inputs as doubles: z-scores under their own names, booleans as 1/0, nulls as 0."""
    out = []
    for c in features:
        src = f"z_{c}" if f"z_{c}" in df.columns else c
        x = F.col(f"`{src}`")
        if c in ONE_HOT_COLUMNS:
            x = x.cast("int")
        out.append(F.coalesce(x.cast("double"), F.lit(0.0)).alias(c))
    return out
