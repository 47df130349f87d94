"""Flow-table jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler runs; each reads the stored tables,
runs the operators and returns a DataFrame (stages are written on the way
where the job keeps them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.columns import normalized_name, protocol_anomaly, without_nan
from netsift.operators.encoding import add_categories, add_duration
from netsift.operators.fan import fan_metrics, host_daily_fan_out
from netsift.operators.features import (
    THRESHOLD_SPECS,
    add_features,
    quantile_thresholds,
    thresholds_frame,
    with_raw_basis,
)
from netsift.operators.labeling import label_flows, truth_coverage
from netsift.plans.prepare import FlowPreparation, final_feature_table
from netsift.schemas import (
    BEHAVIORAL_FEATURES,
    CONNECTION_FEATURES,
    FLOW_CORE_COLUMNS,
    FLOW_CORE_SCHEMA,
    PACKET_FEATURES,
    PROTOCOL_FEATURES,
    RULE_COLUMNS,
    STANDARDIZED_COLUMNS,
    TIMING_FEATURES,
)
from netsift.session import work_path
from netsift.sources.flows import (
    normalize_flows,
    profile_columns,
    publish_feature_store,
    read_stage,
    scan_application,
    scan_feature_store,
    write_stage,
)
from netsift.sources.tables import read_table
from netsift.sources.truth import quarantine_ground_truth, read_ground_truth


def load_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported flow records normalised to one typed row per flow id."""
    return normalize_flows(read_table(spark, tables_dir, "flow_records"))


def load_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = read_ground_truth(read_table(spark, tables_dir, "attack_intervals"))
    return valid


def normalize_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flow id with identifier, 5-tuple, application and counters."""
    return load_flows(spark, tables_dir).select(*FLOW_CORE_COLUMNS)


def fan_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan counts per flow; the enriched stage is written on the way."""
    prep = FlowPreparation(spark, tables_dir, with_labels=False)
    return prep.enriched.select("flow_id", "fan_out_src", "fan_in_src", "fan_in_dst", "fan_out_dst")


def approx_fan_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan counts for very busy hosts.

    The interval-union plan of :func:`fan_metrics` already costs a few sorts
    per flow however busy a host is, so it serves here too and its counts are
    exact (well inside any approximation bound).
    """
    return fan_metrics(load_flows(spark, tables_dir)).select(
        "flow_id", "fan_out_src", "fan_in_src", "fan_in_dst", "fan_out_dst"
    )


def host_daily_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct destinations and flows per source host and UTC day."""
    return host_daily_fan_out(load_flows(spark, tables_dir))


def label_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground-truth label per flow; the labeled stage is written on the way."""
    prep = FlowPreparation(spark, tables_dir)
    return prep.labeled.select("flow_id", "label")


def label_flows_match_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that also require the truth row's given addresses to match."""
    return label_flows(load_flows(spark, tables_dir), load_truth(spark, tables_dir), match_ips=True)


def ground_truth_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attack interval: the flows it marks, those with its addresses, and those with swapped ports."""
    return truth_coverage(load_truth(spark, tables_dir), load_flows(spark, tables_dir))


def attack_share_by_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and label: flows, mean and maximum source fan-out."""
    flows = load_flows(spark, tables_dir)
    fans = fan_metrics(flows)
    labels = label_flows(flows, load_truth(spark, tables_dir), keep=["application_name"])
    joined = labels.join(fans, "flow_id")
    return joined.groupBy(normalized_name("application_name").alias("app"), "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"),
        F.avg("fan_out_src").alias("mean_fan_out_src"),
        F.max("fan_out_src").cast("bigint").alias("max_fan_out_src"),
    )


def flow_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_duration(load_flows(spark, tables_dir)).select("flow_id", "bidirectional_duration_ms")


def ip_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_categories(load_flows(spark, tables_dir)).select("flow_id", "src_ip_class", "dst_ip_class")


def port_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_categories(load_flows(spark, tables_dir)).select("flow_id", "src_port_class", "dst_port_class")


def protocol_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_categories(load_flows(spark, tables_dir)).select(
        "flow_id", "protocol_bucket", protocol_anomaly("protocol_bucket").alias("protocol_anomaly")
    )


def scan_application_job(spark: SparkSession, tables_dir: str, name: str = "HTTP") -> DataFrame:
    return scan_application(load_flows(spark, tables_dir), name).select("flow_id", "application_name")


def profile_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every stored flow-record column, repeats included."""
    return profile_columns(read_table(spark, tables_dir, "flow_records"))


def read_ground_truth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid attack intervals; invalid rows and their number are written to a quarantine folder."""
    return quarantine_ground_truth(read_table(spark, tables_dir, "attack_intervals"), work_path(spark, "truth_quarantine"))


def write_flow_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the normalised flow table to a folder (replacing it) and read it back."""
    path = work_path(spark, "flow_stage")
    flows = normalize_flows_job(spark, tables_dir)
    write_stage(flows, path)
    write_stage(flows, path)
    return read_stage(spark, path, FLOW_CORE_SCHEMA)


def standardize_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 numeric columns z-scored over all flows; the encoded stage is written."""
    prep = FlowPreparation(spark, tables_dir, with_labels=False)
    return prep.encoded.select("flow_id", *[F.col(f"z_{c}").alias(c) for c in STANDARDIZED_COLUMNS])


def quantile_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = FlowPreparation(spark, tables_dir, with_labels=False)
    return thresholds_frame(spark, prep.thresholds)


def approx_quantile_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = FlowPreparation(spark, tables_dir, with_labels=False, exact=False)
    return thresholds_frame(spark, quantile_thresholds(prep.encoded, exact=False))


def _feature_family(spark, tables_dir, columns):
    prep = FlowPreparation(spark, tables_dir, with_labels=False)
    return prep.final.select("flow_id", *columns)


def connection_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_family(spark, tables_dir, CONNECTION_FEATURES)


def timing_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_family(spark, tables_dir, TIMING_FEATURES)


def protocol_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_family(spark, tables_dir, PROTOCOL_FEATURES)


def packet_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_family(spark, tables_dir, PACKET_FEATURES)


def behavioral_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_family(spark, tables_dir, BEHAVIORAL_FEATURES)


def raw_value_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio features and the exfiltration rule on raw values.

    Z-scores can be negative or near zero, which turns a ratio's sign or blows it up; raw values keep its meaning.
    """
    prep = FlowPreparation(spark, tables_dir, with_labels=False)
    flows = add_categories(add_duration(without_nan(prep.enriched)))
    features = add_features(with_raw_basis(flows), quantile_thresholds(flows))
    rules = {*RULE_COLUMNS, "ip_class_mismatch"} - {"potential_exfiltration"}
    families = CONNECTION_FEATURES + TIMING_FEATURES + PACKET_FEATURES + BEHAVIORAL_FEATURES
    return features.select("flow_id", *[c for c in families if c not in rules])


def rule_alerts(final: DataFrame) -> DataFrame:
    """One row per (flow, rule) whose flag is 1."""
    entries = F.array(*[F.when(F.col(r) == 1, F.lit(r)) for r in RULE_COLUMNS])
    return (
        final.select("flow_id", "src_ip", "dst_ip", "bidirectional_first_seen_ms", F.explode(entries).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .select("flow_id", "rule", "src_ip", "dst_ip", "bidirectional_first_seen_ms")
    )


def rule_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_alerts(FlowPreparation(spark, tables_dir, with_labels=False).final)


def rule_alert_quality(final: DataFrame) -> DataFrame:
    """Flagged flows, true positives, precision and recall of each rule against labels."""
    aggs = [F.sum("label").alias("_pos")]
    for i, r in enumerate(RULE_COLUMNS):
        aggs += [F.sum(r).alias(f"f{i}"), F.sum(F.col(r) * F.col("label")).alias(f"t{i}")]
    row = final.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.col(f"f{i}").alias("flagged"), F.col(f"t{i}").alias("tp"))
            for i, r in enumerate(RULE_COLUMNS)
        ]
    )
    e = row.select(F.explode(entries).alias("e"), "_pos")
    flagged = F.coalesce(F.col("e.flagged"), F.lit(0)).cast("bigint")
    tp = F.coalesce(F.col("e.tp"), F.lit(0)).cast("bigint")
    return e.select(
        F.col("e.rule").alias("rule"),
        flagged.alias("flagged"),
        tp.alias("true_positives"),
        F.coalesce(F.try_divide(tp, flagged), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(tp, F.col("_pos")), F.lit(0.0)).cast("double").alias("recall"),
    )


def rule_alert_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_alert_quality(FlowPreparation(spark, tables_dir).final)


def prepare_flow_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation: writes all five stages and returns the final feature table."""
    return final_feature_table(FlowPreparation(spark, tables_dir))


def publish_feature_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the feature store with the final table minus identifiers; read it back."""
    prep = FlowPreparation(spark, tables_dir)
    store = work_path(spark, "feature_store")
    publish_feature_store(final_feature_table(prep), store)
    return scan_feature_store(spark, store)

