"""What a model must know about the flows it was trained on to judge new ones.

Model features compare a flow with others: z-scores need means and deviations, the rules need
quantiles.  New flows must be measured with the numbers of the training flows, or the same flow would
get other features each time more data arrives.  These numbers are stored beside the model and
read back with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from netsift.operators.encoding import add_categories, add_duration, apply_moments, fit_moments, one_hot
from netsift.operators.features import add_features, quantile_thresholds
from netsift.schemas import STANDARDIZED_COLUMNS
from netsift.sources.versions import current_version, write_versioned

_SCHEMA = "kind string, name string, mean double, deviation double, threshold double"


@dataclass(frozen=True)
class FlowStatistics:
    """Mean and population deviation of each numeric column, and the thresholds of the rules."""

    moments: dict[str, tuple[float | None, float | None]]
    thresholds: dict[str, float | None]


def fit_statistics(enriched: DataFrame) -> FlowStatistics:
    """Statistics of flows with fan counts; ``enriched`` is scanned several times."""
    flows = add_duration(enriched)
    return FlowStatistics(fit_moments(flows, STANDARDIZED_COLUMNS), quantile_thresholds(flows))


def save_statistics(spark: SparkSession, statistics: FlowStatistics, path: str) -> str:
    """Store as the new current version of ``path``; returns its folder."""
    rows = [("column", name, mean, deviation, None) for name, (mean, deviation) in statistics.moments.items()]
    rows += [("rule", name, None, None, value) for name, value in statistics.thresholds.items()]
    return write_versioned(spark.createDataFrame(rows, _SCHEMA).coalesce(1), path)


def load_statistics(spark: SparkSession, path: str) -> FlowStatistics:
    rows = spark.read.schema(_SCHEMA).parquet(current_version(spark, path)).collect()
    return FlowStatistics(
        {r.name: (r.mean, r.deviation) for r in rows if r.kind == "column"},
        {r.name: r.threshold for r in rows if r.kind == "rule"},
    )


def add_model_features(enriched: DataFrame, statistics: FlowStatistics) -> DataFrame:
    """Flows with fan counts plus duration, categories, ``z_`` columns and the derived features.

    One projection: every number that depends on other flows comes from ``statistics``.
    """
    wide = one_hot(add_categories(add_duration(enriched)))
    return add_features(apply_moments(wide, statistics.moments, prefix="z_"), statistics.thresholds)
