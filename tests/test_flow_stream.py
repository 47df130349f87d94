"""Jobs over a stream of flow records."""

from pyspark.sql import functions as F

from netsift.streaming.flows import _batch_writer, read_batches


def test_a_batch_that_is_used_twice_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def arrived(flow_id):
        computed.add(1)
        return flow_id

    out = str(tmp_path / "labels")
    _batch_writer(out, lambda rows: rows.unionByName(rows))(spark.range(5).select(arrived("id").alias("flow_id")), 0)
    assert sorted(r.flow_id for r in read_batches(spark, out).collect()) == sorted([*range(5)] * 2)
    assert computed.value == 5
