"""Model selection and evaluation jobs: cross-validation grids, sweeps, holdout reports.

Fits are shared wherever the maths allows: one neighbour search (k up to 10)
serves every k; one set of per-fold class sums serves every Naive Bayes
alpha; one 500-tree isolation forest, scored by tree-count prefixes, serves
the whole tree-count axis.  Independent forest fits run as concurrent Spark
jobs from a small thread pool.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.models.forest import fit_and_predict, fit_forest, forest_predictions, rows_per_leaf, save_model
from netsift.models.isolation import fit_isolation_forest, score_isolation_forest
from netsift.models.knn import knn_scores, nearest_neighbours
from netsift.models.naive_bayes import out_of_fold_naive_bayes
from netsift.operators import metrics as M
from netsift.operators.quantiles import exact_quantiles
from netsift.operators.splits import stratified_folds
from netsift.plans.model_queries import (
    CONTAMINATION,
    FOREST_SETTINGS,
    ISOLATION_TREES,
    KNN_K,
    ModelInputs,
    application_error_analysis,
    isolation_predictions,
    knn_predictions,
    naive_bayes_predictions,
    out_of_fold_predictions,
    scaled_for_isolation,
)
from netsift.schemas import MODEL_FEATURES
from netsift.session import materialize, work_path

KNN_GRID = list(range(1, 11))
ALPHA_GRID = [1e-40, 1e-30, 1e-20, 1e-10, 0.001, 0.01, 0.1, 0.5, 1.0]
TREE_GRID = [10, 50, 100, 200, 300, 400, 500]
ISOLATION_TREE_GRID = [100, 200, 300, 400, 500]
CONTAMINATION_GRID = [0.01, 0.05, 0.1, 0.15, 0.2]
VALIDATION_SWEEPS = {
    "trees": [64, 100, 150, 200],
    "max_depth": list(range(1, 11)),
    "min_split": [2, 4, 6, 8],
    "min_leaf": [1, 2, 3, 4, 5],
    "max_features": [1, 11, 21, 31, 41, 51, 61],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cv_rows(inputs: ModelInputs, application: str = "HTTP") -> DataFrame:
    """Training rows of one application with their own seeded stratified folds, persisted."""
    rows = inputs.train(inputs.application(application)).drop("fold")
    path = work_path(inputs.spark, "cv_rows")
    stratified_folds(rows).write.mode("errorifexists").parquet(path)
    return inputs.spark.read.parquet(path)


def per_fold_summary(pred: DataFrame, setting: str) -> DataFrame:
    """Five metrics per (setting, fold), then mean and population deviation per setting."""
    pred = materialize(pred, "cv_predictions")
    per_fold = M.fold_metrics(pred, [setting, "fold"])
    return M.summarize_folds(per_fold, [setting])


def knn_cross_validation(inputs: ModelInputs, application: str = "HTTP", ks=KNN_GRID) -> DataFrame:
    rows = cv_rows(inputs, application)
    nb = nearest_neighbours(rows, rows, MODEL_FEATURES, max(ks), query_group="fold", reference_group="fold")
    scores = knn_scores(nb, list(ks)).join(rows.select("flow_id", "label", "fold"), "flow_id")
    return per_fold_summary(scores, "k").select(F.col("k").cast("int"), "metric", "mean", "std")


def knn_cross_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold search over k = 1..10 for HTTP flows."""
    return knn_cross_validation(ModelInputs(spark, tables_dir, stored=False))


def nb_alpha_cross_validation(inputs: ModelInputs, application: str = "HTTP", alphas=ALPHA_GRID) -> DataFrame:
    rows = cv_rows(inputs, application)
    pred = out_of_fold_naive_bayes(rows, MODEL_FEATURES, list(alphas))
    return per_fold_summary(pred, "alpha").select(F.col("alpha").cast("double"), "metric", "mean", "std")


def nb_alpha_cross_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold search over the Naive Bayes smoothing alpha for HTTP flows."""
    return nb_alpha_cross_validation(ModelInputs(spark, tables_dir, stored=False))


def _parallel(fn, items, workers: int = 4):
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def forest_tree_cross_validation(inputs: ModelInputs, application: str = "HTTP", trees=TREE_GRID) -> DataFrame:
    rows = cv_rows(inputs, application)
    settings = dict(FOREST_SETTINGS)

    def run(job):
        t, f = job
        others, held = rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f)
        pred = fit_and_predict(others, held, MODEL_FEATURES, ["flow_id", "label", "fold"], **(settings | {"trees": t}))
        pred = pred.withColumn("trees", F.lit(t))
        path = work_path(inputs.spark, "forest_cv")
        pred.write.mode("errorifexists").parquet(path)
        return inputs.spark.read.parquet(path)

    parts = _parallel(run, [(t, f) for t in trees for f in range(5)])
    return per_fold_summary(_union(parts), "trees").select(F.col("trees").cast("int"), "metric", "mean", "std")


def forest_tree_cross_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold search over the forest's tree count for HTTP flows."""
    return forest_tree_cross_validation(ModelInputs(spark, tables_dir, stored=False))


def validation_curve(inputs: ModelInputs, sweeps: dict = VALIDATION_SWEEPS) -> DataFrame:
    """Train and validation hard-label AUC for one-parameter forest sweeps (test part as validation).

    Sweeps meet where they pass the usual settings, and a small split size changes nothing where leaves must be
    larger anyway.  Such values have one and the same forest, which is fitted once.
    """
    train = inputs.train()
    valid = inputs.test()

    def run(settings: dict) -> tuple[float, float]:
        model = fit_forest(train, MODEL_FEATURES, **settings)
        return tuple(float(M.hard_label_auc(forest_predictions(model, rows, ["label"])).first()["auc"]) for rows in (train, valid))

    forests, values = {}, []
    for param, value in ((p, v) for p, swept in sweeps.items() for v in swept):
        settings = FOREST_SETTINGS | {param: value}
        leaf = rows_per_leaf(settings["min_split"], settings["min_leaf"])
        same = tuple((settings | {"min_split": None, "min_leaf": leaf}).items())
        forests.setdefault(same, settings)
        values.append((param, int(value), same))
    found = dict(zip(forests, _parallel(run, forests.values())))
    results = [(param, value, *found[same]) for param, value, same in values]
    return inputs.spark.createDataFrame(results, "param string, value int, train_auc double, valid_auc double")


def validation_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_curve(ModelInputs(spark, tables_dir))


def anomaly_grid(
    inputs: ModelInputs, application: str = "HTTP", trees=ISOLATION_TREE_GRID, contaminations=CONTAMINATION_GRID
) -> DataFrame:
    """Isolation forest tree count by contamination, fitted and scored on the training rows.

    One forest of max(trees) trees is fitted; each tree count is a prefix of it.
    """
    scaled = scaled_for_isolation(inputs, inputs.application(application))
    train = inputs.train(scaled)
    path = work_path(inputs.spark, "anomaly_rows")
    train.write.mode("errorifexists").parquet(path)
    train = inputs.spark.read.parquet(path)
    model = fit_isolation_forest(train, MODEL_FEATURES, trees=max(trees))
    scored = score_isolation_forest(model, train, ["flow_id", "label"], prefixes=list(trees))
    spath = work_path(inputs.spark, "anomaly_scores")
    scored.write.mode("errorifexists").parquet(spath)
    scored = inputs.spark.read.parquet(spath)
    specs = {f"{t}_{c}": (f"score_{t}", 1.0 - c) for t in trees for c in contaminations}
    thresholds = exact_quantiles(scored, specs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("trees"),
                    F.lit(float(c)).alias("contamination"),
                    F.when(F.col(f"score_{t}") > F.lit(thresholds[f"{t}_{c}"]), 1).otherwise(0).alias("prediction"),
                )
                for t in trees
                for c in contaminations
            ]
        )
    )
    long = scored.select("label", cells.alias("g")).select(
        "label", F.col("g.trees").cast("int").alias("trees"), "g.contamination", "g.prediction"
    )
    counts = M.metrics_from_counts(M.binary_counts(long, ["trees", "contamination"]))
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        "trees", "contamination", "accuracy", "precision", "recall", "f1",
        ((F.col("tp") + F.col("fp")) / rows).alias("flagged_share"),
    )


def anomaly_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly_grid(ModelInputs(spark, tables_dir, stored=False))


def grid_pivot_job(spark: SparkSession, tables_dir: str, metric: str = "f1") -> DataFrame:
    """Contamination-by-tree-count matrix of one isolation forest metric."""
    grid = anomaly_grid(ModelInputs(spark, tables_dir, stored=False))
    return M.grid_pivot(grid, "contamination", "trees", metric, ISOLATION_TREE_GRID)


def best_alpha(cv: DataFrame) -> float:
    """Alpha with the highest mean AUC; the smallest alpha among ties."""
    row = cv.filter(F.col("metric") == "auc").orderBy(F.desc("mean"), F.asc("alpha")).first()
    return float(row["alpha"])


def _report(pred: DataFrame, model: str) -> tuple:
    pred = materialize(pred, "holdout_predictions")
    metrics = M.binary_metrics(pred).first()
    auc = M.roc_auc(pred).first()["auc"]
    return (model, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"], auc)


def holdout_report(inputs: ModelInputs, application: str = "HTTP", alpha: float | None = None) -> DataFrame:
    """Refit k-NN, Naive Bayes, random forest and isolation forest on one application's
    training split and compare them on its test split."""
    rows = inputs.application(application)
    if alpha is None:
        alpha = best_alpha(nb_alpha_cross_validation(inputs, application))
    results = [
        _report(knn_predictions(inputs, application, KNN_K), "knn"),
        _report(naive_bayes_predictions(inputs, alpha, rows), "naive_bayes"),
    ]
    forest = fit_forest(inputs.train(rows), MODEL_FEATURES, **(dict(FOREST_SETTINGS) | {"trees": 200}))
    results.append(_report(forest_predictions(forest, inputs.test(rows)), "random_forest"))
    results.append(_report(isolation_predictions(inputs, application, ISOLATION_TREES, CONTAMINATION), "isolation_forest"))
    return inputs.spark.createDataFrame(
        results, "model string, accuracy double, precision double, recall double, f1 double, auc double"
    )


def holdout_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_report(ModelInputs(spark, tables_dir, stored=False))


def application_model_study(inputs: ModelInputs, application: str = "HTTP") -> DataFrame:
    """Whole per-application study: tune k-NN, Naive Bayes and the forest by cross-validated AUC,
    then refit every model with its chosen setting and evaluate it on the test split.

    Returns one row per model with its chosen setting, the cross-validated
    mean AUC of that setting and the test-split metrics.
    """
    knn_cv = knn_cross_validation(inputs, application).filter(F.col("metric") == "auc")
    nb_cv = nb_alpha_cross_validation(inputs, application).filter(F.col("metric") == "auc")
    rf_cv = forest_tree_cross_validation(inputs, application).filter(F.col("metric") == "auc")
    k_row = knn_cv.orderBy(F.desc("mean"), "k").first()
    a_row = nb_cv.orderBy(F.desc("mean"), "alpha").first()
    t_row = rf_cv.orderBy(F.desc("mean"), "trees").first()
    rows = inputs.application(application)
    forest = fit_forest(inputs.train(rows), MODEL_FEATURES, **(dict(FOREST_SETTINGS) | {"trees": int(t_row["trees"])}))
    reports = [
        ("knn", f"k={k_row['k']}", k_row["mean"]) + _report(knn_predictions(inputs, application, int(k_row["k"])), "knn")[1:],
        ("naive_bayes", f"alpha={a_row['alpha']:g}", a_row["mean"])
        + _report(naive_bayes_predictions(inputs, float(a_row["alpha"]), rows), "naive_bayes")[1:],
        ("random_forest", f"trees={t_row['trees']}", t_row["mean"])
        + _report(forest_predictions(forest, inputs.test(rows)), "random_forest")[1:],
        ("isolation_forest", f"trees={ISOLATION_TREES},contamination={CONTAMINATION}", None)
        + _report(isolation_predictions(inputs, application), "isolation_forest")[1:],
    ]
    return inputs.spark.createDataFrame(
        reports,
        "model string, setting string, cv_auc double, accuracy double, precision double, recall double, f1 double, auc double",
    )


def application_model_study_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return application_model_study(ModelInputs(spark, tables_dir, stored=False), "HTTP")


#: Settings of the SMTP study; its Naive Bayes search also tries a smaller alpha.
SMTP_KNN_K, SMTP_TREES, SMTP_ISOLATION = 3, 200, (300, 0.021)
SMTP_ALPHA_GRID = [1e-50, *ALPHA_GRID]


def robust_alpha(cv: DataFrame, alphas: list[float]) -> float:
    """The smallest alpha whose mean AUC is within rounding of the best; the smallest of all if no fold has an AUC."""
    means = {r["alpha"]: r["mean"] for r in cv.filter("metric = 'auc' AND mean IS NOT NULL").collect()}
    return min((a for a, mean in means.items() if mean >= max(means.values()) - 1e-9), default=min(alphas))


def smtp_model_study(inputs: ModelInputs) -> DataFrame:
    """The whole study for SMTP: tune all four models, refit them, and compare them on the test flows.

    The results of the four searches are written on the way.  Only Naive Bayes takes its setting from them; the others
    keep the settings that were chosen for SMTP.
    """
    name = "SMTP"
    materialize(knn_cross_validation(inputs, name), "smtp_k")
    alphas = materialize(nb_alpha_cross_validation(inputs, name, SMTP_ALPHA_GRID), "smtp_alpha")
    materialize(forest_tree_cross_validation(inputs, name), "smtp_trees")
    materialize(anomaly_grid(inputs, name), "smtp_isolation")

    rows, alpha, (trees, contamination) = inputs.application(name), robust_alpha(alphas, SMTP_ALPHA_GRID), SMTP_ISOLATION
    forest = fit_and_predict(inputs.train(rows), inputs.test(rows), MODEL_FEATURES, **(FOREST_SETTINGS | {"trees": SMTP_TREES}))
    predictions = {
        ("knn", float(SMTP_KNN_K)): knn_predictions(inputs, name, SMTP_KNN_K),
        ("naive_bayes", alpha): naive_bayes_predictions(inputs, alpha, rows),
        ("random_forest", float(SMTP_TREES)): forest,
        ("isolation_forest", float(trees)): isolation_predictions(inputs, name, trees, contamination),
    }
    reports = [(*chosen, *_report(pred, chosen[0])[1:]) for chosen, pred in predictions.items()]
    schema = "model string, setting double, accuracy double, precision double, recall double, f1 double, auc double"
    return inputs.spark.createDataFrame(reports, schema)


def smtp_model_study_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smtp_model_study(ModelInputs(spark, tables_dir, stored=False))


def all_app_classification(inputs: ModelInputs) -> DataFrame:
    """Whole all-application study.

    Naive Bayes (alpha 1e-40) and the final forest on the 80/20 split, the
    forest's validation sweeps, a five-fold Naive Bayes report, the fitted
    forest saved for scoring, and the forest's per-application error analysis.
    Side reports are written under the job's work folder; the returned frame
    is the error analysis.
    """
    spark = inputs.spark
    out = inputs.prep.work_dir
    holdout = [
        _report(naive_bayes_predictions(inputs, 1e-40), "naive_bayes"),
    ]
    forest = fit_forest(inputs.train(), MODEL_FEATURES, **FOREST_SETTINGS)
    save_model(forest, f"{out}/all_app_forest")
    forest_pred = materialize(forest_predictions(forest, inputs.test(), ["flow_id", "label"]), "forest_predictions")
    holdout.append(_report(forest_pred, "random_forest"))
    spark.createDataFrame(
        holdout, "model string, accuracy double, precision double, recall double, f1 double, auc double"
    ).write.mode("errorifexists").parquet(f"{out}/holdout_report")
    validation_curve(inputs).write.mode("errorifexists").parquet(f"{out}/validation_curve")
    M.fold_metrics(out_of_fold_predictions(inputs), ["fold"]).write.mode("errorifexists").parquet(f"{out}/fold_report")
    return application_error_analysis(forest_pred, inputs.table)


def all_app_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_app_classification(ModelInputs(spark, tables_dir))

