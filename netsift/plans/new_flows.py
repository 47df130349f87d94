"""Jobs on flows that arrived after a model was trained.

The flows exported first are history: statistics and models are fitted on them alone, with fan counts
that know of no later flow.  The rest are new.  They are measured with the stored statistics, while their
fan counts see every flow, as they would on the day they arrive.
"""

from __future__ import annotations

from functools import cached_property
from math import floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.columns import without_nan
from netsift.models.forest import fit_forest, forest_predictions, load_model, save_model
from netsift.models.statistics import (
    FlowStatistics,
    add_model_features,
    fit_statistics,
    load_statistics,
    save_statistics,
)
from netsift.operators.drift import distribution_shift
from netsift.operators.encoding import add_duration
from netsift.operators.fan import add_fan_metrics, fan_metrics
from netsift.operators.features import model_feature_columns
from netsift.operators.labeling import add_labels
from netsift.operators.prefix import DEFAULT_MAX_ROWS, add_range_bucket, bucketed_rank
from netsift.plans.flow_queries import load_truth
from netsift.plans.model_queries import FOREST_SETTINGS
from netsift.schemas import DERIVED_FEATURES, MODEL_FEATURES, STANDARDIZED_COLUMNS
from netsift.session import materialize, work_path
from netsift.sources.flows import normalize_flows
from netsift.sources.tables import read_table


def split_history(flows: DataFrame, share: float = 0.8, max_rows: int = DEFAULT_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """The first ``share`` of the flows in order of ``exported_at``, then ``flow_id``, and the rest.

    Only the last flow of history is looked for; both parts are then plain filters.
    """
    place = F.struct(F.unix_micros("exported_at").alias("at"), F.col("flow_id").alias("id"))
    placed = flows.select(place.alias("place")).select("place.*")
    rows = placed.count()
    ranged = add_range_bucket(placed, "at", "range") if rows > max_rows else placed.withColumn("range", F.lit(0))
    ranked = bucketed_rank(ranged, [], "range", ["at", "id"], "rank", max_rows)
    last = ranked.filter(F.col("rank") == floor(share * rows)).first()
    if last is None:
        return flows.limit(0), flows
    earlier = place <= F.struct(F.lit(last["at"]).alias("at"), F.lit(last["id"]).alias("id"))
    return flows.filter(earlier), flows.filter(~earlier)


class FlowHistory:
    """Old and new flows of one table folder, with fan counts, and the statistics stored from the old ones."""

    def __init__(self, spark: SparkSession, tables_dir: str, share: float = 0.8, work_dir: str | None = None):
        self.spark, self.tables_dir, self.share = spark, tables_dir, share
        self.work_dir = work_dir or work_path(spark, "history")

    @cached_property
    def flows(self) -> DataFrame:
        records = read_table(self.spark, self.tables_dir, "flow_records")
        return materialize(without_nan(normalize_flows(records, keep_exported_at=True)), "flows")

    @cached_property
    def _parts(self) -> tuple[DataFrame, DataFrame]:
        return split_history(self.flows, self.share)

    @cached_property
    def history(self) -> DataFrame:
        return materialize(add_fan_metrics(self._parts[0]), "old_flows")

    @cached_property
    def new(self) -> DataFrame:
        arrived = self._parts[1]
        return materialize(arrived.join(fan_metrics(self.flows, of=arrived), "flow_id"), "new_flows")

    @cached_property
    def statistics(self) -> FlowStatistics:
        """Fitted on history, stored, and read back."""
        path = f"{self.work_dir}/statistics"
        save_statistics(self.spark, fit_statistics(self.history), path)
        return load_statistics(self.spark, path)

    def model_matrix(self, enriched: DataFrame, *keep: str) -> DataFrame:
        features = add_model_features(enriched, self.statistics)
        return features.select("flow_id", *keep, *model_feature_columns(features, MODEL_FEATURES))


def new_flow_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores and derived features of new flows, measured with the statistics of earlier ones."""
    flows = FlowHistory(spark, tables_dir)
    z_scores = [F.col(f"z_{c}").alias(c) for c in STANDARDIZED_COLUMNS]
    return add_model_features(flows.new, flows.statistics).select("flow_id", *z_scores, *DERIVED_FEATURES)


def score_new_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New flows scored by a forest that was fitted on earlier ones, saved and read back."""
    flows = FlowHistory(spark, tables_dir)
    truth = load_truth(spark, tables_dir)
    train = materialize(flows.model_matrix(add_labels(flows.history, truth), "label"), "history_matrix")
    store = f"{flows.work_dir}/forest"
    save_model(fit_forest(train, MODEL_FEATURES, **FOREST_SETTINGS), store)
    arrived = flows.model_matrix(add_labels(flows.new, truth), "label")
    return forest_predictions(load_model(store), arrived).select("flow_id", "label", "prediction", "score")


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which numeric columns of new flows are distributed otherwise than those of earlier ones."""
    flows = FlowHistory(spark, tables_dir)
    return distribution_shift(add_duration(flows.history), add_duration(flows.new), STANDARDIZED_COLUMNS)
