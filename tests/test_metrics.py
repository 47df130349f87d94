import numpy as np
import pytest

from netsift.operators import metrics as M

PRED = "label int, prediction int, score double"


def _example(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]
    return spark.createDataFrame([(lab, int(s > 0.5), s) for lab, s in rows], PRED)


def test_counts_metrics_and_auc(spark):
    df = _example(spark)
    c = M.binary_counts(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 1, 2)
    m = M.binary_metrics(df).first()
    assert all(m[k] == pytest.approx(2 / 3) for k in ("accuracy", "precision", "recall", "f1"))
    assert M.roc_auc(df).first().auc == pytest.approx(5 / 6)
    assert M.approx_roc_auc(df).first().auc == pytest.approx(5 / 6)
    assert M.hard_label_auc(df).first().auc == pytest.approx(2 / 3)


def test_roc_curve_points(spark):
    pts = sorted((r.threshold, r.fpr, r.tpr) for r in M.roc_curve(_example(spark)).collect())
    assert pts == [
        (0.1, 1.0, 1.0), (0.3, pytest.approx(2 / 3), 1.0), (0.4, pytest.approx(1 / 3), 1.0),
        (0.8, pytest.approx(1 / 3), pytest.approx(2 / 3)), (0.9, 0.0, pytest.approx(1 / 3)), (float("inf"), 0.0, 0.0),
    ]


def test_empty_denominators(spark):
    df = spark.createDataFrame([(0, 0, 0.1), (0, 0, 0.2)], PRED)
    m = M.binary_metrics(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    assert M.roc_auc(df).first().auc is None
    named = df.selectExpr("'app' AS app", "*")
    rep = M.error_analysis(named, "app").first()
    assert rep.false_negative_pct is None and rep.error_share_pct is None and rep.error_pct == 0.0


def test_auc_matches_pairwise_on_random_scores(spark):
    rng = np.random.default_rng(1)
    lab = rng.integers(0, 2, 2000)
    score = np.round(rng.random(2000) + lab * 0.3, 2)
    df = spark.createDataFrame([(int(a), 0, float(s)) for a, s in zip(lab, score)], PRED).repartition(5)
    pos, neg = score[lab == 1], score[lab == 0]
    exp = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert M.roc_auc(df).first().auc == pytest.approx(exp, rel=1e-12)
    assert abs(M.approx_roc_auc(df).first().auc - exp) <= 0.01


def _interp_brute_force(fpr, tpr, grid):
    # Highest tpr at repeated fpr, linear in between (monotone curve).
    out = []
    for x in grid:
        eq = tpr[np.isclose(fpr, x, rtol=0, atol=1e-15)]
        if len(eq):
            out.append(eq.max())
            continue
        lo = np.nonzero(fpr < x)[0]
        hi = np.nonzero(fpr > x)[0]
        i, j = lo[-1], hi[0]
        out.append(tpr[i] + (x - fpr[i]) * (tpr[j] - tpr[i]) / (fpr[j] - fpr[i]))
    return np.asarray(out)


def test_mean_roc_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for fold in range(3):
        lab = rng.integers(0, 2, 300)
        score = np.round(rng.random(300) + lab * 0.4, 1)
        rows += [(int(a), 0, float(s), fold) for a, s in zip(lab, score)]
    df = spark.createDataFrame(rows, PRED + ", fold int")
    got = np.array([r.mean_tpr for r in M.mean_roc(df, "fold", 100).orderBy("i").collect()])
    grid = np.linspace(0, 1, 100)
    curves = []
    for fold in range(3):
        sub = [(r[0], r[2]) for r in rows if r[3] == fold]
        lab = np.array([a for a, _ in sub]); sc = np.array([s for _, s in sub])
        th = np.sort(np.unique(sc))[::-1]
        fpr = np.array([0.0] + [((sc >= t) & (lab == 0)).sum() / (lab == 0).sum() for t in th])
        tpr = np.array([0.0] + [((sc >= t) & (lab == 1)).sum() / (lab == 1).sum() for t in th])
        curves.append(_interp_brute_force(fpr, tpr, grid))
    exp = np.mean(curves, axis=0)
    exp[0], exp[-1] = 0.0, 1.0
    assert np.allclose(got, exp, atol=1e-12)


def test_classification_report_and_confusion(spark):
    df = _example(spark)
    rep = {r.row_name: r for r in M.classification_report(df).collect()}
    assert rep["1"].support == 3 and rep["0"].support == 3 and rep["accuracy"].f1 == pytest.approx(2 / 3)
    cells = {(r.label, r.prediction): r.flows for r in M.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_score_histogram_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in [0.0, 0.5, 1.0, 1.0]], "score double")
    h = M.score_histogram(df, 0.9, 2).collect()
    assert [(r.bin, r.flows) for r in h] == [(1, 1), (2, 3)]
    same = M.score_histogram(spark.createDataFrame([(1.0,), (1.0,)], "score double"), None, 50).collect()
    assert len(same) == 1 and same[0].density is None and same[0].flows == 2


def test_auc_without_rows_is_null(spark):
    from netsift.operators.metrics import roc_auc

    assert [r.auc for r in roc_auc(spark.createDataFrame([], "label int, score double")).collect()] == [None]
