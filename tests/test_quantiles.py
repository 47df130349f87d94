import numpy as np
import pytest

from netsift.operators.quantiles import approx_quantiles, exact_quantiles


def test_example_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_quantiles(df, {"q": ("x", 0.95)})["q"] == pytest.approx(8.95)


@pytest.mark.parametrize("max_bracket", [5, 50, 10_000])
def test_matches_numpy_with_narrowing(spark, max_bracket):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 800).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double").repartition(7)
    ps = [0.0, 0.05, 0.1, 0.5, 0.93, 0.95, 1.0]
    got = exact_quantiles(df, {f"p{p}": ("x", p) for p in ps}, accuracy=100, max_bracket=max_bracket)
    for p in ps:
        assert got[f"p{p}"] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, {"q": ("x", 0.5)})["q"] is None


def test_approx_rank_error_bound(spark):
    vals = np.arange(10_000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = approx_quantiles(df, {"q": ("x", 0.95)})["q"]
    assert abs(got - 0.95 * 9999) <= 0.01 * len(vals)
