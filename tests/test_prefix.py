import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from netsift.operators.prefix import bucketed_lag, bucketed_rank, bucketed_running_max, bucketed_running_sum


def _data(spark):
    random.seed(3)
    rows = [(random.choice("ab"), random.randint(0, 5000), i, random.randint(-3, 3)) for i in range(3000)]
    # One hot key with most rows.
    rows += [("hot", random.randint(0, 5000), 10_000 + i, random.randint(-3, 3)) for i in range(6000)]
    return spark.createDataFrame(rows, "k string, t long, id long, v long").withColumn("b", F.floor(F.col("t") / 97))


def test_running_sum_equals_window(spark):
    df = _data(spark)
    got = bucketed_running_sum(df, ["k"], "b", ["t", "id"], "v", "s", max_rows=0).select("id", "s")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("id", F.sum("v").over(w).alias("s"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_rank_lag_and_max_equal_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select("id", F.row_number().over(w).alias("r"), F.lag("t").over(w).alias("p"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = bucketed_rank(df, ["k"], "b", ["t", "id"], "r", max_rows=0)
    got = bucketed_lag(got, ["k"], "b", "t", "p", tie_breakers=["id"], max_rows=0)
    got = bucketed_running_max(got, ["k"], "b", ["t", "id"], "v", "m", inclusive=False, max_rows=0).select(
        "id", "r", "p", "m"
    )
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_plain_path_equals_split_path(spark):
    df = _data(spark)
    a = bucketed_running_sum(df, ["k"], "b", ["t", "id"], "v", "s").select("id", "s")
    b = bucketed_running_sum(df, ["k"], "b", ["t", "id"], "v", "s", max_rows=0).select("id", "s")
    assert a.exceptAll(b).count() == 0


def test_split_scan_keeps_null_keys(spark):
    from netsift.operators.prefix import bucketed_rank

    rows = spark.createDataFrame([(None, 0, 1), ("a", 0, 1), ("a", 1, 2)], "k string, b int, t int")
    for most in (0, 100):
        assert sorted(r.n for r in bucketed_rank(rows, ["k"], "b", ["t"], "n", max_rows=most).collect()) == [1, 1, 2]
