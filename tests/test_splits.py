import hashlib

from pyspark.sql import functions as F

from netsift.operators.splits import ordered_folds, split_and_folds, stratified_folds, stratified_split


def _labeled(spark, n=2003):
    return spark.createDataFrame([(i * 7 + 3, int(i % 9 == 0)) for i in range(n)], "flow_id long, label int")


def test_split_matches_md5_order_and_proportion(spark):
    df = _labeled(spark)
    got = {r.flow_id: r.split for r in stratified_split(df).collect()}
    rows = df.collect()
    for lab in (0, 1):
        ids = sorted((hashlib.md5(f"42:{r.flow_id}".encode()).hexdigest(), r.flow_id) for r in rows if r.label == lab)
        n_test = round(0.2 * len(ids))
        assert all(got[i] == "test" for _, i in ids[:n_test]) and all(got[i] == "train" for _, i in ids[n_test:])


def test_split_independent_of_partitioning(spark):
    df = _labeled(spark)
    a = split_and_folds(df.repartition(1))
    b = split_and_folds(df.repartition(13))
    assert a.exceptAll(b).count() == 0


def test_folds_balanced(spark):
    sizes = split_and_folds(_labeled(spark)).groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r.label == lab]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_ordered_folds_contiguous_larger_first(spark):
    df = _labeled(spark, 23)
    rows = ordered_folds(df).orderBy("flow_id").collect()
    for lab in (0, 1):
        folds = [r.fold for r in rows if r.label == lab]
        assert folds == sorted(folds)
        counts = [folds.count(f) for f in range(5) if f in folds]
        assert counts == sorted(counts, reverse=True) and max(counts) - min(counts) <= 1


def test_large_classes_are_not_left_in_one_partition_each(spark):
    rows = spark.range(240_000).select(F.col("id").alias("flow_id"), (F.col("id") % 2).cast("int").alias("label"))
    folds = stratified_folds(rows)
    assert folds.select(F.spark_partition_id()).distinct().count() > 2
    assert {r["count"] for r in folds.groupBy("label", "fold").count().collect()} == {24_000}


def test_large_classes_are_ranked_without_a_shuffle_for_bucket_sizes(spark, capsys):
    rows = spark.range(3_000_000).select(F.col("id").alias("flow_id"), (F.col("id") % 2).cast("int").alias("label"))
    split_and_folds(rows).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
