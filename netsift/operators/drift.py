"""How far the distribution of each column has moved between two sets of rows."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.prefix import DEFAULT_MAX_ROWS, bucketed_running_sum


def _add_ranges(df: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """A column ``<name>_range`` for each column: the number of its value's range, in order of the values."""
    cuts = df.approxQuantile(columns, [i / ranges for i in range(1, ranges)], 0.001)
    splits = [[float("-inf"), *(sorted(set(c)) or [0.0]), float("inf")] for c in cuts]
    placed = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[f"{c}_range" for c in columns], handleInvalid="keep")
    return placed.transform(df)


def distribution_shift(history: DataFrame, new: DataFrame, columns: list[str], max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """One row for each column: ``history_flows``, ``new_flows``, ``mean_shift`` and ``ks``.

    The first two count values, null and NaN left out.  ``mean_shift`` is the difference of the means in
    population deviations of ``history``.  ``ks`` is the largest difference, over all x, between the two shares
    of values up to x.  Both are null without values on either side.

    Equal values are counted together before the shares are added up in order.  With more than ``max_rows``
    rows the order is cut into ranges of values, so that no column has to fit one task.
    """
    sides = [df.select(*[F.col(c).cast("double").alias(c) for c in columns], F.lit(i).alias("_new")) for i, df in enumerate((history, new))]
    rows = sides[0].unionByName(sides[1])
    split = max_rows <= 0 or rows.count() > max_rows
    rows = _add_ranges(rows, columns, 256) if split else rows.withColumns({f"{c}_range": F.lit(0) for c in columns})

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_range").cast("int").alias("range"), F.col(c).alias("value")) for c in columns])
    values = rows.select("_new", F.explode(values).alias("v")).select("v.*", "_new").filter("value is not null and not isnan(value)")
    counts = values.groupBy("column_name", "range", "value").agg(F.count_if(F.col("_new") == 0).alias("old"), F.count_if(F.col("_new") == 1).alias("new"))
    upto = bucketed_running_sum(counts, ["column_name"], "range", ["value"], ["old", "new"], ["old_upto", "new_upto"], max_rows=0 if split else max_rows)

    def of(side: int):
        return F.when(F.col("_new") == side, F.col("value"))

    totals = values.groupBy("column_name").agg(
        F.count(of(0)).alias("history_flows"),
        F.count(of(1)).alias("new_flows"),
        F.try_divide(F.avg(of(1)) - F.avg(of(0)), F.stddev_pop(of(0))).alias("mean_shift"),
    )
    apart = F.abs(F.try_divide("old_upto", "history_flows") - F.try_divide("new_upto", "new_flows"))
    apart = upto.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(apart).alias("ks"))
    named = history.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = named.join(totals, "column_name", "left").join(apart, "column_name", "left")
    return found.fillna(0, ["history_flows", "new_flows"]).select("column_name", "history_flows", "new_flows", "mean_shift", "ks")
