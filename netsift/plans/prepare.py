"""The preparation job: flow records and ground truth to the final feature table.

Stages, each written to ``work_dir/<stage>`` and read back so that later steps
start from a short lineage and multi-pass statistics scan Parquet, not the
whole upstream plan:

* raw: one typed row per flow id (22 fields plus ``flow_id`` and ``capture_id``)
* enriched: + four fan counts over a centred 10 s window
* labeled: + ground-truth ``label`` (with ``folds`` also the row's ``split`` and ``fold``)
* encoded: + duration, IP/port classes, protocol bucket, 22 one-hot columns and
  ``z_<column>`` z-scores of the 19 numeric columns (raw values are kept)
* final: + the 21 derived features
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators.encoding import (
    add_categories,
    add_duration,
    apply_moments,
    fit_moments,
    one_hot,
)
from netsift.operators.fan import add_fan_metrics, fan_metrics
from netsift.operators.features import add_features, model_feature_columns, quantile_thresholds
from netsift.operators.labeling import add_labels, label_flows
from netsift.operators.splits import split_and_folds
from netsift.schemas import FLOW_COLUMNS, MODEL_FEATURES, ONE_HOT_COLUMNS, STANDARDIZED_COLUMNS
from netsift.session import materialize, work_path, write_compact
from netsift.sources.flows import normalize_flows
from netsift.sources.tables import read_table
from netsift.sources.truth import read_ground_truth


# What fan counts and labels are found from.
_ENDPOINTS_AND_TIMES = [
    "flow_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bidirectional_first_seen_ms", "bidirectional_last_seen_ms",
]


class FlowPreparation:
    """Lazily built, stage-by-stage flow feature tables for one table folder."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        work_dir: str | None = None,
        window_s: int = 10,
        with_labels: bool = True,
        exact: bool = True,
        match_ips: bool = False,
        keep_stages: bool = True,
        folds: bool = False,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.work_dir = (work_dir or work_path(spark, "prepare")).rstrip("/")
        self.window_s = window_s
        self.with_labels = with_labels
        self.exact = exact
        self.match_ips = match_ips
        self.keep_stages = keep_stages
        self.folds = folds

    def _stage(self, name: str, df: DataFrame, required: bool = False) -> DataFrame:
        """Write and re-read a stage; without ``keep_stages`` only the stages that
        save recomputation (raw, and the last one that needs a shuffle) are written."""
        if not (self.keep_stages or required):
            return df
        return write_compact(df, self.stage_path(name))

    def stage_path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    @cached_property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "flow_records")

    @cached_property
    def raw(self) -> DataFrame:
        return self._stage("raw", normalize_flows(self.records).select(*FLOW_COLUMNS), required=True)

    @cached_property
    def enriched(self) -> DataFrame:
        return self._stage("enriched", add_fan_metrics(self.raw, self.window_s), required=not self.with_labels)

    @cached_property
    def truth(self) -> DataFrame:
        valid, _ = read_ground_truth(read_table(self.spark, self.tables_dir, "attack_intervals"))
        return valid

    @cached_property
    def labeled(self) -> DataFrame:
        if not self.folds:
            return self._stage("labeled", add_labels(self.enriched, self.truth, self.match_ips), required=True)
        # All that is added to a flow is found from a few of its columns, so the wide rows move only once: by flow id,
        # which brings copies together and serves the join as well.
        flows = write_compact(self.records.select(*_ENDPOINTS_AND_TIMES).distinct(), self.stage_path("endpoints"))
        labels = materialize(label_flows(flows, self.truth, self.match_ips), "labels")
        added = fan_metrics(flows, self.window_s).join(split_and_folds(labels), "flow_id")
        return self._stage("labeled", normalize_flows(self.records.repartition("flow_id")).join(added, "flow_id"), required=True)

    @property
    def _unencoded(self) -> DataFrame:
        return self.labeled if self.with_labels else self.enriched

    @cached_property
    def moments(self) -> dict:
        return fit_moments(add_duration(self._unencoded), STANDARDIZED_COLUMNS)

    @cached_property
    def encoded(self) -> DataFrame:
        wide = one_hot(add_categories(add_duration(self._unencoded)))
        return self._stage("encoded", apply_moments(wide, self.moments, prefix="z_"))

    @cached_property
    def thresholds(self) -> dict:
        return quantile_thresholds(self.encoded, exact=self.exact)

    @cached_property
    def final(self) -> DataFrame:
        return self._stage("final", add_features(self.encoded, self.thresholds))

    def model_matrix(self, extra: list[str] | None = None) -> DataFrame:
        """flow_id, label (when labeled), application_name and the 62 model features as doubles."""
        keep = ["flow_id", "application_name"] + (["label"] if self.with_labels else []) + (extra or [])
        return self.final.select(*keep, *model_feature_columns(self.final, MODEL_FEATURES))


def final_feature_table(prep: FlowPreparation) -> DataFrame:
    """The final table in stored layout: z-scores in place of raw values, protocol as one-hot.

    70 feature and identity columns plus ``flow_id`` and ``capture_id``.
    """
    f = prep.final
    keep = [
        "flow_id",
        "capture_id",
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        "application_name",
        "bidirectional_first_seen_ms",
        "bidirectional_last_seen_ms",
    ]
    cols = [F.col(c) for c in keep]
    cols += [F.col(f"z_{c}").alias(c) for c in STANDARDIZED_COLUMNS]
    if "label" in f.columns:
        cols.append(F.col("label"))
    cols += [F.col(f"`{c}`") for c in ONE_HOT_COLUMNS]
    derived = [c for c in MODEL_FEATURES if c not in STANDARDIZED_COLUMNS and c not in ONE_HOT_COLUMNS]
    cols += [F.col(c) for c in derived]
    return f.select(*cols)
