"""Searches and reports on made-up flows whose attacks stand apart from all others."""

import numpy as np
import pandas as pd
import pytest
from netsift.operators import metrics as M
from netsift.operators.splits import split_and_folds
from netsift.plans.experiments import anomaly_grid, forest_tree_cross_validation, holdout_report, knn_cross_validation, nb_alpha_cross_validation, validation_curve
from netsift.plans.model_queries import ModelInputs, out_of_fold_predictions
from netsift.schemas import MODEL_FEATURES

METRICS = {"accuracy", "precision", "recall", "f1", "auc"}


@pytest.fixture(scope="module")
def inputs(spark):
    draw = np.random.default_rng(9)
    label = (np.arange(300) % 10 == 0).astype(int)
    # Every other feature is high for attacks, the rest are high for all other flows.
    high = np.where(np.arange(len(MODEL_FEATURES)) % 2, label[:, None], 1 - label[:, None])
    rows = pd.DataFrame(draw.random(high.shape) + 20 * high, columns=MODEL_FEATURES)
    rows.insert(0, "flow_id", range(300))
    rows["label"], rows["application_name"] = label, "HTTP"
    made = ModelInputs(spark, "")
    made.__dict__["table"] = split_and_folds(spark.createDataFrame(rows)).cache()
    return made


def means(summary, setting) -> dict:
    return {(r[setting], r.metric): r["mean"] for r in summary.collect()}


def test_searches_report_five_metrics_for_each_setting(inputs):
    for search, setting, values in (
        (knn_cross_validation, "k", [1, 3]), (nb_alpha_cross_validation, "alpha", [1e-10, 1.0]), (forest_tree_cross_validation, "trees", [5]),
    ):
        found = means(search(inputs, "HTTP", values), setting)
        assert set(found) == {(v, m) for v in values for m in METRICS}
        assert min(found.values()) >= 0.9, setting


def test_too_many_neighbours_outvote_the_attacks(inputs):
    # A fold's training part holds about 19 attacks, fewer than half of 41 neighbours.
    found = means(knn_cross_validation(inputs, "HTTP", [41]), "k")
    assert found[41, "recall"] == 0 and found[41, "auc"] == 1


def test_curve_has_one_row_per_value(inputs):
    rows = validation_curve(inputs, {"max_depth": [1, 2], "trees": [3]}).collect()
    assert {(r.param, r.value) for r in rows} == {("max_depth", 1), ("max_depth", 2), ("trees", 3)}
    assert all(r.train_auc == r.valid_auc == 1 for r in rows if r.param == "max_depth")


def test_anomaly_grid_flags_the_wanted_share(inputs):
    rows = anomaly_grid(inputs, "HTTP", [20, 50], [0.1, 0.2]).collect()
    assert {(r.trees, r.contamination) for r in rows} == {(t, c) for t in (20, 50) for c in (0.1, 0.2)}
    for r in rows:
        assert r.flagged_share == pytest.approx(r.contamination, abs=0.02) and r.recall > 0.9


def test_every_fold_is_reported_on_its_own_rows(inputs):
    report = M.fold_metrics(out_of_fold_predictions(inputs), ["fold"]).collect()
    assert len(report) == 5 and all((r.tp, r.fp, r.fn, r.tn, r.auc) == (6, 0, 0, 54, 1.0) for r in report)


def test_holdout_compares_four_models(inputs):
    rows = {r.model: r for r in holdout_report(inputs, "HTTP", alpha=0.1).collect()}
    assert set(rows) == {"knn", "naive_bayes", "random_forest", "isolation_forest"}
    assert all(rows[m].f1 == 1 for m in ("knn", "naive_bayes", "random_forest")) and rows["isolation_forest"].auc > 0.9
