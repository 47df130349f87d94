"""Fan-in and fan-out of both endpoints over a centred time window of flow starts.

For a flow f starting at t the frame is every flow g (from any capture)
starting in [t - h, t + h], h = window // 2, both ends inclusive:

* fan_out_src: distinct g.dst_ip with g.src_ip = f.src_ip
* fan_in_src:  distinct g.src_ip with g.dst_ip = f.src_ip
* fan_in_dst:  distinct g.src_ip with g.dst_ip = f.dst_ip
* fan_out_dst: distinct g.dst_ip with g.src_ip = f.dst_ip

A sliding ``collect_set`` costs rows x frame size and puts a flooded host in
one task.  Instead, each edge (host, peer, t) covers the closed interval
[t - h, t + h]; a peer is counted at time x when one of its intervals covers x.
Sorting a pair's edges by time, the part of edge i not already covered by
earlier ones is [max(t_i - h, t_{i-1} + h + 1), t_i + h], so the union is a
set of disjoint pieces.  Each piece adds +1 at its start and -1 one
millisecond after its end, and the count at x is the running sum of those
deltas up to x.

The deltas are added up per host and millisecond before the running sum, so the
rows that a host brings to it follow the time it was seen, not its number of
flows.  Flows then look up the counts of their two hosts at their start.  Where even
that is too much for one task, the scans run per time bucket (see
:mod:`netsift.operators.prefix`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.prefix import bucketed_lag, bucketed_running_sum
from netsift.schemas import FAN_COLUMNS


def fan_metrics(
    flows: DataFrame,
    window_s: int = 10,
    bucket_ms: int = 60_000,
    max_host_rows: int = 2_000_000,
    of: DataFrame | None = None,
) -> DataFrame:
    """Exact fan counts per flow: ``flow_id`` plus the four ``FAN_COLUMNS`` (bigint).

    ``flows`` needs ``flow_id``, ``src_ip``, ``dst_ip`` and
    ``bidirectional_first_seen_ms``; flow ids must be unique.  ``of`` names the flows to
    count for, all by default; they see every flow of ``flows``, and themselves only if
    they are among them.  When some host has more than ``max_host_rows`` edges the scans
    run per ``bucket_ms`` time bucket; otherwise per host.  Neither choice changes the result.
    """
    half = (window_s * 1000) // 2
    start_ms = F.col("bidirectional_first_seen_ms").alias("t")
    asked = (flows if of is None else of).select("flow_id", "src_ip", "dst_ip", start_ms)

    def bucket(c):
        return F.floor(F.col(c) / F.lit(bucket_ms)).cast("bigint")

    edges = flows.select("src_ip", "dst_ip", start_ms)
    busiest = edges.select(F.explode(F.array("src_ip", "dst_ip")).alias("host")).groupBy("host").count().agg(F.max("count")).first()[0] or 0
    split = busiest > max_host_rows
    # Both ends of a pair see the same intervals, so these are cut once, before each end gets its own row.
    if split:
        edges = bucketed_lag(edges.withColumn("b", bucket("t")), ["src_ip", "dst_ip"], "b", "t", "prev_t", max_rows=0)
    else:
        edges = edges.withColumn("prev_t", F.lag("t").over(Window.partitionBy("src_ip", "dst_ip").orderBy("t")))
    start = F.greatest(F.col("t") - half, F.coalesce(F.col("prev_t") + half + 1, F.col("t") - half))
    pieces = edges.select("src_ip", "dst_ip", start.alias("start"), (F.col("t") + half + 1).alias("stop")).filter("start < stop")

    def end(role, host):
        return F.struct(F.lit(role).alias("role"), F.col(host).alias("host"))

    ends = F.explode(F.array(end("out", "src_ip"), end("in", "dst_ip"))).alias("e")
    pieces = pieces.select(ends, "start", "stop").select("e.role", "e.host", "start", "stop")

    def change(time, delta):
        return F.struct(F.col(time).alias("time"), F.lit(delta).alias("delta"))

    changes = pieces.select("role", "host", F.explode(F.array(change("start", 1), change("stop", -1))).alias("c")).select(
        "host",
        "c.time",
        F.when(F.col("role") == "out", F.col("c.delta")).otherwise(0).alias("fan_out"),
        F.when(F.col("role") == "in", F.col("c.delta")).otherwise(0).alias("fan_in"),
        F.lit(False).alias("wanted"),
    )
    looked_up = asked.select(
        F.explode(F.array("src_ip", "dst_ip")).alias("host"), F.col("t").alias("time"),
        F.lit(0).alias("fan_out"), F.lit(0).alias("fan_in"), F.lit(True).alias("wanted"),
    )
    rows = changes.unionByName(looked_up)
    # Gathered by host, the rows needn't move again for its running sums.
    moments = (rows if split else rows.repartition("host")).groupBy("host", "time").agg(
        F.sum("fan_out").alias("fan_out"), F.sum("fan_in").alias("fan_in"), F.max("wanted").alias("wanted")
    )
    if split:
        counts = bucketed_running_sum(
            moments.withColumn("b", bucket("time")), ["host"], "b", ["time"], ["fan_out", "fan_in"], ["out", "in"], max_rows=0
        )
    else:
        so_far = Window.partitionBy("host").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
        counts = moments.withColumns({"out": F.sum("fan_out").over(so_far), "in": F.sum("fan_in").over(so_far)})
    counts = counts.filter("wanted").select("host", "time", "out", "in")
    for side in ("src", "dst"):
        own = counts.select(F.col("host").alias(f"{side}_ip"), F.col("time").alias("t"), F.col("out").alias(f"fan_out_{side}"), F.col("in").alias(f"fan_in_{side}"))
        asked = asked.join(own, [f"{side}_ip", "t"], "left")
    return asked.select("flow_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FAN_COLUMNS])


def add_fan_metrics(flows: DataFrame, window_s: int = 10, bucket_ms: int = 60_000) -> DataFrame:
    """``flows`` with the four fan columns appended (the enriched stage)."""
    return flows.join(fan_metrics(flows, window_s, bucket_ms), "flow_id")


def host_daily_fan_out(flows: DataFrame) -> DataFrame:
    """Distinct destinations and flows per (source host, UTC day).

    Flows are first counted per destination, which spreads a busy host over
    many tasks; a quiet host then costs a few rows rather than a sketch.
    """
    day = F.date_from_unix_date(F.floor(F.col("bidirectional_first_seen_ms") / F.lit(86_400_000)).cast("int"))
    per_destination = flows.groupBy("src_ip", day.alias("day"), "dst_ip").agg(F.count(F.lit(1)).alias("n"))
    return per_destination.groupBy("src_ip", "day").agg(F.count("dst_ip").alias("distinct_dst"), F.sum("n").alias("flows"))
