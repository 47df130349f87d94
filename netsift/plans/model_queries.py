"""Split, scaling and model jobs over the prepared feature table.

Every job takes a Spark session and the table folder.  The model input (flow
id, application, label, split, fold and the 62 model features) is a plain
projection of the labeled flows.  Jobs that read all of it many times write it
once as a stage; the others compute it as they read, or write only the rows of
the application that they are about.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.columns import normalized_name
from netsift.models.forest import (
    feature_importance,
    fit_forest,
    forest_predictions,
    load_model,
    save_model,
    top_features,
)
from netsift.models.isolation import fit_isolation_forest, flag_anomalies, score_isolation_forest
from netsift.models.knn import approx_knn_classify, knn_classify
from netsift.models.naive_bayes import fit_naive_bayes, out_of_fold_naive_bayes
from netsift.operators import metrics as M
from netsift.operators.encoding import (
    add_duration,
    apply_moments,
    decode_labels,
    encode_labels,
    fit_label_codes,
    fit_minimums,
    fit_moments,
    label_coding,
    shift_nonnegative,
)
from netsift.operators.labeling import label_flows
from netsift.operators.splits import (
    class_balance,
    ordered_folds,
    split_sizes,
    stratified_folds,
    stratified_split,
)
from netsift.plans.flow_queries import load_flows, load_truth
from netsift.plans.prepare import FlowPreparation
from netsift.schemas import MODEL_FEATURES, STANDARDIZED_COLUMNS
from netsift.session import materialize, work_path, write_compact
from netsift.sources.flows import scan_application
from netsift.sources.versions import current_version, write_versioned

# Final settings of the all-application random forest.
FOREST_SETTINGS = dict(trees=150, max_depth=5, min_split=4, min_leaf=4, max_features="sqrt", seed=42)
NAIVE_BAYES_ALPHA = 1e-40
KNN_K = 9
ISOLATION_TREES = 200
CONTAMINATION = 0.07


class ModelInputs:
    """Prepared, labeled, split model input for one table folder.

    Without ``stored`` the whole table is not written, only the applications that are asked for.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, work_dir: str | None = None, stored: bool = True):
        self.spark = spark
        self.stored = stored
        self._applications: dict[str, DataFrame] = {}
        self.prep = FlowPreparation(spark, tables_dir, work_dir, keep_stages=False, folds=True)

    @cached_property
    def table(self) -> DataFrame:
        matrix = self.prep.model_matrix(["split", "fold"])
        return write_compact(matrix, self.prep.stage_path("model_input")) if self.stored else matrix

    def application(self, name: str) -> DataFrame:
        if self.stored:
            return scan_application(self.table, name)
        if name not in self._applications:
            self._applications[name] = write_compact(scan_application(self.table, name), work_path(self.spark, "application_input"))
        return self._applications[name]

    def train(self, df: DataFrame | None = None) -> DataFrame:
        return (self.table if df is None else df).filter(F.col("split") == "train")

    def test(self, df: DataFrame | None = None) -> DataFrame:
        return (self.table if df is None else df).filter(F.col("split") == "test")


def labeled_flows(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return label_flows(load_flows(spark, tables_dir), load_truth(spark, tables_dir), keep=keep)


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split(labeled_flows(spark, tables_dir)).select("flow_id", "label", "split")


def stratified_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_folds(labeled_flows(spark, tables_dir)).select("flow_id", "label", "fold")


def ordered_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_folds(labeled_flows(spark, tables_dir)).select("flow_id", "label", "fold")


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_balance(stratified_split(labeled_flows(spark, tables_dir)))


def split_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_sizes(stratified_folds(labeled_flows(spark, tables_dir)))


def _named_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = stratified_split(labeled_flows(spark, tables_dir, keep=["application_name"]))
    return split.withColumn("app", F.coalesce(F.trim("application_name"), F.lit("Unknown")))


def encode_application_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application codes 0..n-1 from the training split's sorted names; unseen names get n."""
    named = _named_flows(spark, tables_dir)
    model = fit_label_codes(named.filter(F.col("split") == "train"), "app", "app_code")
    return encode_labels(named, model).select("flow_id", "app", "app_code")


def decode_application_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded flows with their names back, from the stored coding; names unseen in training have none."""
    named = _named_flows(spark, tables_dir)
    model = fit_label_codes(named.filter(F.col("split") == "train"), "app", "app_code")
    store = work_path(spark, "application_coding")
    write_versioned(label_coding(spark, model), store)
    coded = encode_labels(named, model).select("flow_id", "app_code")
    return decode_labels(coded, spark.read.parquet(current_version(spark, store)), "app_code", "app")


def _raw_with_split(spark, tables_dir):
    return add_duration(FlowPreparation(spark, tables_dir, keep_stages=False, folds=True).labeled)


def fit_apply_scaler_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw numeric columns z-scored with training-split means and deviations."""
    df = _raw_with_split(spark, tables_dir)
    moments = fit_moments(df.filter(F.col("split") == "train"), STANDARDIZED_COLUMNS)
    return apply_moments(df, moments).select("flow_id", "split", *STANDARDIZED_COLUMNS)


def shift_nonnegative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table z-scores shifted by their training minimum and clamped at 0."""
    prep = FlowPreparation(spark, tables_dir, keep_stages=False, folds=True)
    z = prep.encoded.select(
        "flow_id", "label", "split", *[F.col(f"z_{c}").alias(c) for c in STANDARDIZED_COLUMNS]
    )
    mins = fit_minimums(z.filter(F.col("split") == "train"), STANDARDIZED_COLUMNS)
    return shift_nonnegative(z, mins).select("flow_id", "split", *STANDARDIZED_COLUMNS)


def naive_bayes_predictions(inputs: ModelInputs, alpha: float = NAIVE_BAYES_ALPHA, rows: DataFrame | None = None) -> DataFrame:
    rows = inputs.table if rows is None else rows
    model = fit_naive_bayes(inputs.train(rows), MODEL_FEATURES, alpha)
    return model.transform(inputs.test(rows)).select("flow_id", "label", "prediction", "score")


def naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial Naive Bayes over all applications, fitted on the training split."""
    return naive_bayes_predictions(ModelInputs(spark, tables_dir, stored=False))


def knn_predictions(inputs: ModelInputs, application: str = "HTTP", k: int = KNN_K) -> DataFrame:
    rows = inputs.application(application)
    test = inputs.test(rows)
    pred = knn_classify(inputs.train(rows), test, MODEL_FEATURES, k)
    return test.select("flow_id", "label").join(pred, "flow_id").select("flow_id", "label", "prediction", "score")


def knn_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 9-nearest-neighbour predictions for the HTTP test flows."""
    return knn_predictions(ModelInputs(spark, tables_dir, stored=False))


class ForestRun:
    """The all-application forest: fitted once, saved, and reusable by later jobs."""

    def __init__(self, inputs: ModelInputs, settings: dict | None = None):
        self.inputs = inputs
        self.settings = settings or FOREST_SETTINGS

    @cached_property
    def model(self):
        return fit_forest(self.inputs.train(), MODEL_FEATURES, **self.settings)

    @property
    def model_store(self) -> str:
        """Folder holding the saved versions of the model."""
        return self.inputs.prep.stage_path("forest_model")

    @cached_property
    def model_path(self) -> str:
        """Folder of the saved model version (saved on first use)."""
        return save_model(self.model, self.model_store)

    def predictions(self, model=None) -> DataFrame:
        return forest_predictions(model or self.model, self.inputs.test(), ["flow_id", "label"])


def random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (150 trees, depth 5) over all applications; the model is saved for scoring."""
    run = ForestRun(ModelInputs(spark, tables_dir, stored=False))
    _ = run.model_path
    return run.predictions().select("flow_id", "label", "prediction", "score")


def feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ForestRun(ModelInputs(spark, tables_dir, stored=False))
    return feature_importance(run.model, MODEL_FEATURES)


def top_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ForestRun(ModelInputs(spark, tables_dir, stored=False))
    return top_features(feature_importance(run.model, MODEL_FEATURES), 20)


def save_and_score_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted forest, reload it and score the test flows with the reloaded model.

    Raises if any prediction or score differs from the unsaved model's.
    """
    run = ForestRun(ModelInputs(spark, tables_dir, stored=False))
    before = run.predictions().withColumnsRenamed({"prediction": "p0", "score": "s0"})
    _ = run.model_path
    reloaded = load_model(run.model_store)
    after = run.predictions(reloaded)
    joined = after.join(before.drop("label"), "flow_id")
    bad = joined.filter((F.col("p0") != F.col("prediction")) | (F.abs(F.col("s0") - F.col("score")) > 1e-12)).count()
    if bad:
        raise AssertionError(f"{bad} predictions changed after reloading the saved model")
    return after.select("flow_id", "label", "prediction", "score")


def scaled_for_isolation(inputs: ModelInputs, rows: DataFrame) -> DataFrame:
    """Model features z-scored again with the training rows' statistics."""
    moments = fit_moments(inputs.train(rows), MODEL_FEATURES)
    base = rows.select("flow_id", "label", "split", *[F.col(f"`{c}`") for c in MODEL_FEATURES])
    return apply_moments(base, moments)


def isolation_forest_predictions(inputs: ModelInputs, rows: DataFrame, trees: int, contamination: float) -> DataFrame:
    """Test rows of ``rows`` scored and flagged by a forest fitted on its training rows."""
    scaled = materialize(scaled_for_isolation(inputs, rows), "isolation_scaled")
    train = inputs.train(scaled)
    model = fit_isolation_forest(train, MODEL_FEATURES, trees=trees)
    # The threshold takes several passes over the training scores.
    train_scores = materialize(score_isolation_forest(model, train, ["flow_id"]), "isolation_scores")
    test_scores = score_isolation_forest(model, inputs.test(scaled), ["flow_id", "label"])
    return flag_anomalies(test_scores, train_scores, contamination).select("flow_id", "label", "prediction", "score")


def isolation_predictions(
    inputs: ModelInputs, application: str = "HTTP", trees: int = ISOLATION_TREES, contamination: float = CONTAMINATION
) -> DataFrame:
    return isolation_forest_predictions(inputs, inputs.application(application), trees, contamination)


def isolation_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation forest anomaly scores and flags for the HTTP test flows."""
    return isolation_predictions(ModelInputs(spark, tables_dir, stored=False))


def out_of_fold_predictions(inputs: ModelInputs, alpha: float = NAIVE_BAYES_ALPHA) -> DataFrame:
    rows = inputs.table.select("flow_id", "label", "fold", *[F.col(f"`{c}`") for c in MODEL_FEATURES])
    return out_of_fold_naive_bayes(rows, MODEL_FEATURES, [alpha]).select(
        "flow_id", "fold", "label", "prediction", "score"
    )


def out_of_fold_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow scored by the Naive Bayes model fitted on the other four folds."""
    return out_of_fold_predictions(ModelInputs(spark, tables_dir, stored=False))


def fold_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: accuracy, precision, recall, F1, AUC and confusion counts of out-of-fold Naive Bayes."""
    pred = out_of_fold_predictions(ModelInputs(spark, tables_dir, stored=False))
    return M.fold_metrics(pred, ["fold"]).select(
        "fold", "accuracy", "precision", "recall", "f1", "auc", "tp", "fp", "fn", "tn"
    )


def application_error_analysis(pred: DataFrame, flows: DataFrame) -> DataFrame:
    """Per-application error report for any predictions (joined to the flows' names)."""
    named = pred.join(flows.select("flow_id", "application_name"), "flow_id")
    return M.error_analysis(named, normalized_name("application_name"))


def approx_knn_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed-bucket approximate 9-nearest-neighbour predictions for the HTTP test flows."""
    inputs = ModelInputs(spark, tables_dir, stored=False)
    rows = inputs.application("HTTP")
    test = inputs.test(rows)
    pred = approx_knn_classify(inputs.train(rows), test, MODEL_FEATURES, KNN_K)
    return test.select("flow_id", "label").join(pred, "flow_id").select("flow_id", "label", "prediction", "score")
