"""Evaluation of predictions: counts, rates, ROC, AUC, reports and error analysis.

Every function takes a predictions DataFrame with ``label`` (0/1),
``prediction`` (0/1) and, where needed, ``score`` (higher means more likely
an attack), plus optional grouping columns ``by`` (fold, model, setting...).
Rates with a zero denominator are 0 unless stated otherwise.  ROC work is
done on per-score counts with bucketed prefix sums, so no step sorts all
scores of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.prefix import add_range_bucket, bucketed_running_sum

METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "auc"]


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_counts(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """TP, FP, FN, TN per group."""
    by = by or []
    lab, prd = F.col("label"), F.col("prediction")
    return pred.groupBy(*by).agg(
        F.count_if((lab == 1) & (prd == 1)).cast("bigint").alias("tp"),
        F.count_if((lab == 0) & (prd == 1)).cast("bigint").alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).cast("bigint").alias("fn"),
        F.count_if((lab == 0) & (prd == 0)).cast("bigint").alias("tn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and F1 of class 1 to a counts frame."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _rate(tp, tp + fp)
    recall = _rate(tp, tp + fn)
    return counts.withColumns(
        {
            "accuracy": _rate(tp + tn, tp + fp + fn + tn),
            "precision": precision,
            "recall": recall,
            "f1": _rate(2 * precision * recall, precision + recall),
        }
    )


def binary_metrics(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return metrics_from_counts(binary_counts(pred, by)).select(*by, "accuracy", "precision", "recall", "f1")


def hard_label_auc(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """AUC of 0/1 predictions: (TPR + TNR) / 2."""
    by = by or []
    c = binary_counts(pred, by)
    tpr = _rate(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = _rate(F.col("tn"), F.col("tn") + F.col("fp"))
    return c.select(*by, ((tpr + tnr) / 2).alias("auc"))


def confusion_matrix(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per group and (label, prediction) cell, empty cells as 0."""
    by = by or []
    c = binary_counts(pred, by)
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(p).alias("prediction"), F.col(name).alias("flows"))
            for lab, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select(*by, F.explode(cells).alias("c")).select(
        *by, F.col("c.label").cast("int").alias("label"), F.col("c.prediction").cast("int").alias("prediction"),
        F.col("c.flows").cast("bigint").alias("flows"),
    )


def classification_report(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    by = by or []
    c = binary_counts(pred, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn

    def cls(t, f_p, f_n):
        p = _rate(t, t + f_p)
        r = _rate(t, t + f_n)
        return p, r, _rate(2 * p * r, p + r)

    p1, r1, f1 = cls(tp, fp, fn)
    p0, r0, f0 = cls(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = _rate(tp + tn, rows)

    def w(a, b):
        return _rate(a * s0 + b * s1, rows)

    entries = F.array(
        F.struct(F.lit("0").alias("row_name"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_name"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), rows.alias("support")),
        F.struct(
            F.lit("macro avg").alias("row_name"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
            ((f0 + f1) / 2).alias("f1"), rows.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_name"), w(p0, p1).alias("precision"), w(r0, r1).alias("recall"),
            w(f0, f1).alias("f1"), rows.alias("support"),
        ),
    )
    return c.select(*by, F.explode(entries).alias("e")).select(
        *by, "e.row_name", F.col("e.precision").cast("double").alias("precision"),
        F.col("e.recall").cast("double").alias("recall"), F.col("e.f1").cast("double").alias("f1"),
        F.col("e.support").cast("bigint").alias("support"),
    )


def roc_points(pred: DataFrame, by: list[str] | None = None, buckets: int = 1024) -> DataFrame:
    """Per group and distinct score: counts at the score and cumulative counts at or above it.

    Columns: by..., score, pos, neg, tp (positives with score >= s), fp, P, N.
    """
    by = by or []
    per_score = pred.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    staged = add_range_bucket(per_score, "score", "_sb", buckets).withColumn("_sb", -F.col("_sb"))
    cum = bucketed_running_sum(staged, by, "_sb", [F.desc("score")], ["pos", "neg"], ["tp", "fp"]).drop("_sb")
    totals = per_score.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if by:
        return cum.join(totals, by)
    row = totals.first()
    p, n = (row["P"] or 0, row["N"] or 0) if row else (0, 0)
    return cum.withColumns({"P": F.lit(p).cast("bigint"), "N": F.lit(n).cast("bigint")})


def roc_curve(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, high to low, plus the origin at +infinity."""
    by = by or []
    pts = roc_points(pred, by)
    curve = pts.select(
        *by, F.col("score").cast("double").alias("threshold"), _rate(F.col("fp"), F.col("N")).alias("fpr"),
        _rate(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = pts.select(*by).distinct().select(
        *by, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve)


def roc_auc(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve; tied scores count one half; null when P or N is 0.

    Each distinct score adds neg_s * (positives above s + pos_s / 2) / (P * N).
    """
    by = by or []
    pts = roc_points(pred, by)
    contrib = F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)
    return pts.groupBy(*by).agg(
        F.try_divide(F.sum(contrib), F.first("P").cast("double") * F.first("N").cast("double")).alias("auc")
    )


def approx_roc_auc(pred: DataFrame, by: list[str] | None = None, bins: int = 10_000) -> DataFrame:
    """AUC from per-bin label counts over approximate-quantile score bins.

    Pairs within one bin count one half, so the error is at most the share of
    positive-negative pairs that share a bin.  The binned table is at most
    ``bins`` rows per group.
    """
    by = by or []
    binned = add_range_bucket(pred.select(*by, "score", "label"), "score", "_bin", bins)
    per_bin = binned.groupBy(*by, "_bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy(F.desc("_bin")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    above = F.coalesce(F.sum("pos").over(w), F.lit(0))
    scored = per_bin.withColumn("_c", F.col("neg") * (above + F.col("pos") / 2.0))
    return scored.groupBy(*by).agg(
        F.try_divide(F.sum("_c"), F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("auc")
    )


def mean_roc(pred: DataFrame, by: str = "fold", points: int = 100) -> DataFrame:
    """Mean ROC over the groups of ``by`` on the grid fpr_i = i / (points - 1).

    Each group's TPR at fpr_i interpolates linearly between consecutive curve
    points in fpr order, taking the highest TPR where several points share an
    fpr.  Curve points are reduced to at most ``points`` cells per group with
    exact integer arithmetic (fpr_i * N = i * N / (points - 1)), so only a
    small table is scanned in order.  The mean is pinned to 0 and 1 at the ends.
    """
    m = points - 1
    pts = roc_points(pred, [by]).select(by, "tp", "fp", "P", "N")
    origin = pts.select(by, "P", "N").distinct().select(by, F.lit(0).alias("tp"), F.lit(0).alias("fp"), "P", "N")
    pts = pts.unionByName(origin)
    # Cell c holds points with c*N <= fp*m < (c+1)*N, i.e. fpr in [x_c, x_{c+1}).
    cell = F.when(F.col("N") > 0, F.floor(F.col("fp") * m / F.col("N"))).otherwise(F.lit(0)).cast("int")
    on_grid = (F.col("fp") * m) == (cell * F.col("N"))
    cells = pts.withColumn("_cell", cell).groupBy(by, "_cell").agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.max(F.when(on_grid, F.col("tp"))).alias("exact_tp"),
        F.max(F.struct("fp", "tp")).alias("last_pt"),
        F.min(F.when(~on_grid, F.struct("fp", "tp"))).alias("first_above"),
        F.min(F.struct("fp", "tp")).alias("first_pt"),
    )
    groups = cells.select(by, "P", "N").distinct()
    grid = groups.select(by, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(m))).alias("i"))
    frame = grid.join(cells.drop("P", "N").withColumnRenamed("_cell", "i"), [by, "i"], "left")
    w_before = Window.partitionBy(by).orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy(by).orderBy("i").rowsBetween(1, Window.unboundedFollowing)
    left = F.coalesce(F.max("last_pt").over(w_before), F.struct(F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp")))
    right = F.coalesce(F.col("first_above"), F.min("first_pt").over(w_after))
    frame = frame.withColumns({"_left": left, "_right": right})
    x = F.col("i") * F.col("N") / F.lit(m)
    lf, lt = F.col("_left.fp"), F.col("_left.tp")
    rf, rt = F.col("_right.fp"), F.col("_right.tp")
    interp = F.when(F.col("_right").isNull(), lt).otherwise(lt + (x - lf) * (rt - lt) / (rf - lf))
    tp_at = F.when(F.col("exact_tp").isNotNull(), F.col("exact_tp")).otherwise(interp)
    per_group = frame.select(by, "i", _rate(tp_at, F.col("P")).alias("tpr"))
    mean = per_group.groupBy("i").agg(F.avg("tpr").alias("mean_tpr"))
    return mean.select(
        F.col("i").cast("int").alias("i"),
        (F.col("i") / F.lit(float(m))).alias("fpr"),
        F.when(F.col("i") == 0, 0.0).when(F.col("i") == m, 1.0).otherwise(F.col("mean_tpr")).alias("mean_tpr"),
    )


def fold_metrics(pred: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy, precision, recall, F1, AUC and confusion counts per group."""
    counts = metrics_from_counts(binary_counts(pred, by))
    return counts.join(roc_auc(pred, by), by, "left")


def summarize_folds(per_fold: DataFrame, by: list[str] | None = None, metrics=METRIC_NAMES) -> DataFrame:
    """Mean and population deviation across folds of each metric: one row per (group, metric)."""
    by = by or []
    long = per_fold.select(
        *by, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("e")
    ).select(*by, "e.metric", "e.v")
    return long.groupBy(*by, "metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))


def error_analysis(pred: DataFrame, group: Column | str) -> DataFrame:
    """Per group: rows, errors, false negatives, error %, false-negative %, share of all errors.

    Percentages are rounded half to even at 2 decimals; a rate whose
    denominator is 0 is null.
    """
    g = F.col(group) if isinstance(group, str) else group
    err = F.col("prediction") != F.col("label")
    fneg = (F.col("label") == 1) & (F.col("prediction") == 0)
    per = pred.groupBy(g.alias("app")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(err).cast("bigint").alias("errors"),
        F.count_if(fneg).cast("bigint").alias("false_negatives"),
        F.count_if(F.col("label") == 1).alias("_pos"),
    )
    all_errors = F.sum("errors").over(Window.partitionBy())

    def pct(n, d):
        return F.bround(F.try_divide(F.lit(100.0) * n, d.cast("double")), 2)

    return per.select(
        "app", "total", "errors", "false_negatives",
        pct(F.col("errors"), F.col("total")).alias("error_pct"),
        pct(F.col("false_negatives"), F.when(F.col("_pos") > 0, F.col("_pos"))).alias("false_negative_pct"),
        pct(F.col("errors"), F.when(all_errors > 0, all_errors)).alias("error_share_pct"),
    )


def top_error_groups(report: DataFrame, n: int = 10) -> DataFrame:
    """Top n groups by error %, false-negative % and share of errors (nulls last, then name)."""
    rankings = ["error_pct", "false_negative_pct", "error_share_pct"]
    long = report.select(
        "app", F.explode(F.array(*[F.struct(F.lit(r).alias("ranking"), F.col(r).alias("value")) for r in rankings])).alias("e")
    ).select(F.col("e.ranking").alias("ranking"), "app", F.col("e.value").alias("value"))
    w = Window.partitionBy("ranking").orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("app"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "ranking", "rank", "app", "value"
    )


def score_histogram(scores: DataFrame, threshold: float | None, bins: int = 50) -> DataFrame:
    """Equal-width density histogram of ``score`` over [min, max], empty bins included.

    ``threshold`` (e.g. the contamination quantile) is repeated on every row.
    When all scores are equal there is one bin with null density.
    """
    stats = scores.agg(F.min("score").alias("lo"), F.max("score").alias("hi"), F.count("score").alias("n")).first()
    spark = scores.sparkSession
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    th = F.lit(threshold).cast("double")
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, flows bigint, density double, threshold double")
    if hi == lo:
        return spark.range(1).select(
            F.lit(1).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"),
            F.lit(int(n)).cast("bigint").alias("flows"), F.lit(None).cast("double").alias("density"), th.alias("threshold"),
        )
    width = (float(hi) - float(lo)) / bins
    b = F.least(F.floor((F.col("score") - F.lit(float(lo))) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = scores.filter(F.col("score").isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("flows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    flows = F.coalesce(F.col("flows"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"),
        flows.alias("flows"),
        (flows / F.lit(float(n) * width)).alias("density"),
        th.alias("threshold"),
    ).orderBy("bin")


def grid_pivot(results: DataFrame, row: str, col: str, metric: str, values: list | None = None) -> DataFrame:
    """A row-by-column matrix of one metric (one row per ``row`` value)."""
    return results.groupBy(row).pivot(col, values).agg(F.first(metric)).orderBy(row)


def best_config(results: DataFrame, metric: str, order: str = "config_id") -> DataFrame:
    """The row with the highest metric; the first in grid order among ties."""
    return results.orderBy(F.desc(metric), F.asc(order)).limit(1)
