from pyspark.sql import functions as F

from netsift.functions.columns import ip_class, port_class, protocol_anomaly, protocol_bucket, ratio
from netsift.operators.encoding import fit_moments, standardize, shift_nonnegative


def test_ip_class_bounds(spark):
    ips = ["127.0.0.1", "128.0.0.1", "191.2.3.4", "192.0.0.1", "223.1.1.1", "224.0.0.1", "239.9.9.9", "240.0.0.1",
           "fe80::1", "not-an-ip", "256.1.1.1", None]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [r[0] for r in df.select(ip_class("ip")).collect()]
    assert got == ["Class A", "Class B", "Class B", "Class C", "Class C", "Class D (multicast)",
                   "Class D (multicast)", "Class E (reserved)", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_port_class_bounds(spark):
    ports = [0, 1023, 1024, 49151, 49152, 65535, 65536, -1, None]
    df = spark.createDataFrame([(p,) for p in ports], "p int")
    got = [r[0] for r in df.select(port_class("p")).collect()]
    assert got == ["WellKnown", "WellKnown", "Registered", "Registered", "Dynamic", "Dynamic", "Unknown", "Unknown",
                   "Unknown"]


def test_protocol_bucket_and_anomaly(spark):
    df = spark.createDataFrame([(6,), (47,), (132,), (17,), (1,)], "p int")
    rows = df.select(protocol_bucket("p").alias("b")).select("b", protocol_anomaly("b").alias("a")).collect()
    assert [(r.b, r.a) for r in rows] == [(6, 0), (0, 1), (132, 1), (17, 0), (1, 1)]


def test_ratio_null_when_denominator_cancels(spark):
    df = spark.createDataFrame([(1.0, -1e-6), (2.0, 1.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got[0] is None and abs(got[1] - 2.0 / (1.0 + 1e-6)) < 1e-12 and got[2] is None


def test_zscore_population_and_constant(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, c double")
    m = fit_moments(df, ["x", "c"])
    assert abs(m["x"][0] - 1.5) < 1e-12 and abs(m["x"][1] - 1.118034) < 1e-6
    z = standardize(df, ["x", "c"]).collect()
    assert [r.c for r in z] == [0.0] * 5
    assert z[4].x is None and abs(z[0].x + 1.5 / 1.118034) < 1e-5


def test_shift_keeps_nulls_and_clamps(spark):
    df = spark.createDataFrame([(1.0,), (-2.0,), (None,)], "x double")
    got = [r.x for r in shift_nonnegative(df, {"x": 0.0}).collect()]
    assert got == [1.0, 0.0, None]
