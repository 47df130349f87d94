"""Fixed schemas and column lists shared by every stage.

Every table is read with an explicit schema so that a file written with a
different type fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve packet statistics a flow meter exports per flow.
STAT_COLUMNS = [
    "bidirectional_mean_ps",
    "bidirectional_stddev_ps",
    "src2dst_mean_ps",
    "src2dst_stddev_ps",
    "dst2src_mean_ps",
    "dst2src_stddev_ps",
    "bidirectional_mean_piat_ms",
    "bidirectional_stddev_piat_ms",
    "src2dst_mean_piat_ms",
    "src2dst_stddev_piat_ms",
    "dst2src_mean_piat_ms",
    "dst2src_stddev_piat_ms",
]

SIZE_STAT_COLUMNS = STAT_COLUMNS[:6]
PIAT_STAT_COLUMNS = STAT_COLUMNS[6:]

# Fan counts added by the window stage, in stored order.
FAN_COLUMNS = ["fan_out_src", "fan_in_dst", "fan_in_src", "fan_out_dst"]

# The nineteen numeric columns that are z-scored in the encoded stage.
STANDARDIZED_COLUMNS = (
    ["bidirectional_bytes", "bidirectional_packets", "bidirectional_duration_ms"]
    + STAT_COLUMNS
    + FAN_COLUMNS
)

# Identifier, capture, 5-tuple, application and counter columns of a flow.
FLOW_CORE_COLUMNS = [
    "flow_id",
    "capture_id",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "protocol",
    "application_name",
    "bidirectional_packets",
    "bidirectional_bytes",
    "bidirectional_first_seen_ms",
    "bidirectional_last_seen_ms",
]

FLOW_COLUMNS = FLOW_CORE_COLUMNS + STAT_COLUMNS

FLOW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("bidirectional_packets", T.LongType()),
        T.StructField("bidirectional_bytes", T.LongType()),
        T.StructField("bidirectional_first_seen_ms", T.LongType()),
        T.StructField("bidirectional_last_seen_ms", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in STAT_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType())]
)

FLOW_SCHEMA = T.StructType([f for f in FLOW_RECORD_SCHEMA.fields if f.name != "exported_at"])

FLOW_CORE_SCHEMA = T.StructType([f for f in FLOW_SCHEMA.fields if f.name in FLOW_CORE_COLUMNS])

PACKET_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("packet_no", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("eth_type", T.IntegerType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("packet_no", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("link_type", T.StringType()),
        T.StructField("snaplen", T.IntegerType()),
        T.StructField("file_bytes", T.LongType()),
    ]
)

TRUTH_SCHEMA = T.StructType(
    [
        T.StructField("truth_id", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("first_timestamp_ms", T.LongType()),
        T.StructField("last_timestamp_ms", T.LongType()),
        T.StructField("attack_type", T.StringType()),
    ]
)

PORT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("application_name", T.StringType()),
    ]
)

# One-hot vocabularies. Fixed, so a category missing from the data still
# gets its (all false) column and the feature width never changes.
IP_CLASSES = [
    "Class A",
    "Class B",
    "Class C",
    "Class D (multicast)",
    "Class E (reserved)",
]
# Protocols kept as their own bucket; everything else maps to 0.
KEPT_PROTOCOLS = [6, 17, 89, 1, 132]
PROTOCOL_BUCKETS = [0, 1, 6, 17, 89, 132]
PORT_CLASSES = ["Dynamic", "Registered", "WellKnown"]

ONE_HOT_COLUMNS = (
    [f"src_ip_class_{c}" for c in IP_CLASSES]
    + [f"dst_ip_class_{c}" for c in IP_CLASSES]
    + [f"protocol_{p}" for p in PROTOCOL_BUCKETS]
    + [f"src_port_class_{c}" for c in PORT_CLASSES]
    + [f"dst_port_class_{c}" for c in PORT_CLASSES]
)

CONNECTION_FEATURES = [
    "fan_ratio_src",
    "fan_ratio_dst",
    "fan_total_src",
    "fan_total_dst",
    "connection_asymmetry",
    "connection_intensity",
    "ip_class_mismatch",
    "potential_broadcast_attack",
]
TIMING_FEATURES = ["piat_ratio_src2dst", "piat_ratio_stddev", "timing_regularity", "burst_factor"]
PROTOCOL_FEATURES = ["suspicious_port_protocol", "protocol_anomaly"]
PACKET_FEATURES = ["ps_ratio_src2dst", "ps_variation_ratio", "flow_efficiency", "flow_regularity"]
BEHAVIORAL_FEATURES = ["potential_scan", "potential_ddos", "potential_exfiltration"]

DERIVED_FEATURES = (
    CONNECTION_FEATURES + TIMING_FEATURES + PROTOCOL_FEATURES + PACKET_FEATURES + BEHAVIORAL_FEATURES
)

# The five rule-based detectors, in report order.
RULE_COLUMNS = [
    "potential_broadcast_attack",
    "suspicious_port_protocol",
    "potential_scan",
    "potential_ddos",
    "potential_exfiltration",
]

# Model input: z-scores, one-hot indicators and derived features (62 columns).
MODEL_FEATURES = STANDARDIZED_COLUMNS + ONE_HOT_COLUMNS + DERIVED_FEATURES
