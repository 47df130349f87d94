"""Flow assembly: normalised packets to bidirectional flows with statistics.

Packets of one capture, protocol and unordered endpoint pair form a key.  In
(ts_ms, packet_no) order, a packet opens a new flow when it comes at least
60 s after the previous packet of the key (idle timeout) or at least 120 s
after the first packet of the current flow (active timeout).

Plan, per key (and, when a key is too busy for one task, per key and time bucket):

1. previous packet time (bucketed lag) marks idle cuts;
2. each packet's idle-session start is a running maximum of cut times;
3. an idle session shorter than the active timeout is one flow.  Longer ones
   need sequential cuts (each depends on the previous one); only their
   packet times are sorted and walked through, from cut to cut with a binary
   search.  The walk keeps nothing but the current flow's start, so a session may
   be of any length;
4. each packet's flow start is a running maximum over all cut times, the walk's cuts standing among the packets.

Flow statistics then come from one grouped aggregation (directions relative to
the key's lower endpoint, oriented afterwards by the first packet's sender)
and, for inter-arrival times, one lag per flow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.prefix import bucketed_lag, bucketed_running_max
from netsift.session import work_path, write_compact

# Functions shipped to executors are pickled with this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENDPOINTS = ["src_ip", "src_port", "dst_ip", "dst_port"]
KEY = ["capture_id", "protocol", "_a_ip", "_a_port", "_b_ip", "_b_port"]
FLOW_KEY = ["capture_id", "first_packet_no"]


def with_endpoint_key(packets: DataFrame) -> DataFrame:
    """Adds the unordered endpoint pair (a = lower of (ip, port), b = higher) and ``_from_a``."""
    src = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    dst = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    lo, hi = F.least(src, dst), F.greatest(src, dst)
    return packets.withColumns(
        {
            "_a_ip": lo["ip"],
            "_a_port": lo["port"],
            "_b_ip": hi["ip"],
            "_b_port": hi["port"],
            "_from_a": (F.col("src_ip") == lo["ip"]) & (F.col("src_port") == lo["port"]),
        }
    )


def _active_cuts(active_ms: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Walks sorted packet times; all it keeps between batches is the session and the current flow's start."""
        session, start = None, 0
        for rows in batches:
            keys, times, cuts = rows[[*KEY, "_idle_start"]], rows["ts_ms"].to_numpy(np.int64), []
            begins = np.flatnonzero((keys != keys.shift()).any(axis=1))
            for at, end in zip(begins, [*begins[1:], len(rows)]):
                if (own := tuple(keys.iloc[at])) != session:
                    session, start = own, times[at]
                while (at := at + int(np.searchsorted(times[at:end], start + active_ms))) < end:
                    start = times[at]
                    cuts.append(at)
            yield rows.iloc[cuts]

    return cut


def _largest_group(df: DataFrame, keys: list[str]) -> int:
    """Rows of the busiest key, or a few more: keys are told apart by their hashes, which are shorter."""
    return df.groupBy(F.xxhash64(*keys).alias("h")).count().agg(F.max("count")).first()[0] or 0


def assign_flows(
    packets: DataFrame,
    idle_ms: int = 60_000,
    active_ms: int = 120_000,
    bucket_ms: int = 600_000,
    max_key_rows: int = 2_000_000,
) -> DataFrame:
    """Normalised packets plus the key columns, ``_from_a`` and ``_flow_start`` (ms).

    One aggregation finds the busiest key.  When every key fits in one task
    (at most ``max_key_rows`` packets) the ordered scans are plain windows per
    key; otherwise they run per (key, ``bucket_ms`` time bucket) so a hot key
    is spread over many tasks.  Both give the same flows.
    """
    bucket = F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("bigint")
    # The key holds both endpoints; the packet's own columns for them are put back at the end.
    keyed = with_endpoint_key(packets).drop(*_ENDPOINTS).withColumn("_tb", bucket)
    split = _largest_group(keyed, KEY) > max_key_rows
    # Rows without a packet number come before the packets of their time.
    order = ["ts_ms", F.col("packet_no").asc_nulls_first()]
    per_key = Window.partitionBy(*KEY).orderBy(*order)

    def running_max(df: DataFrame, value: Column, out: str) -> DataFrame:
        if split:
            return bucketed_running_max(df, KEY, "_tb", order, value, out, max_rows=0)
        return df.withColumn(out, F.max(value).over(per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    if split:
        lagged = bucketed_lag(keyed, KEY, "_tb", "ts_ms", "_prev", tie_breakers=["packet_no"], max_rows=0)
    else:
        lagged = keyed.withColumn("_prev", F.lag("ts_ms").over(per_key))
    idle_cut = F.col("_prev").isNull() | ((F.col("ts_ms") - F.col("_prev")) >= F.lit(idle_ms))
    sessions = running_max(lagged.withColumn("_idle_cut", idle_cut), F.when(F.col("_idle_cut"), F.col("ts_ms")), "_idle_start")
    sessions = write_compact(sessions.drop("_prev"), work_path(packets.sparkSession, "idle_sessions"))
    spans = sessions.groupBy(*KEY, "_idle_start").agg(F.max("ts_ms").alias("_end"))
    long_sessions = spans.filter(F.col("_end") - F.col("_idle_start") >= F.lit(active_ms)).drop("_end")
    session = [*KEY, "_idle_start"]
    times = sessions.join(long_sessions, session, "left_semi").select(*session, "ts_ms")
    ordered = times.repartition(*session).sortWithinPartitions(*session, "ts_ms")
    cuts = ordered.mapInPandas(_active_cuts(active_ms), ordered.schema).select(*KEY, "ts_ms", bucket.alias("_tb"), F.lit(True).alias("_idle_cut"))
    # Each cut is a row of its own among the packets, so that no join has to find them.
    flagged = sessions.unionByName(cuts, allowMissingColumns=True)
    placed = running_max(flagged, F.when(F.col("_idle_cut"), F.col("ts_ms")), "_flow_start").filter("packet_no IS NOT NULL")
    own = {f"{end}_{part}": F.when(F.col("_from_a") == (end == "src"), F.col(f"_a_{part}")).otherwise(F.col(f"_b_{part}")) for end in ("src", "dst") for part in ("ip", "port")}
    return placed.withColumns(own).select(*packets.columns, *KEY[2:], "_from_a", "_flow_start")


def _first_packet() -> Column:
    """Twice the number of a flow's first packet, plus one if it came from endpoint a: one long, so flows aggregate by hash."""
    packet = F.col("packet_no") * 2 + F.when(F.col("_from_a"), 1).otherwise(0)
    return F.min(F.when(F.col("ts_ms") == F.col("_flow_start"), packet))


def flow_table(assigned: DataFrame) -> DataFrame:
    """One row per flow with identity, orientation, counters and packet-size statistics.

    Columns: capture_id, first_packet_no, src/dst ip and port, protocol,
    first/last seen, packets and bytes both ways and per direction, and the
    six size statistics.  Sample deviations; fewer than two values give 0 and
    an empty direction gives mean and deviation 0.
    """
    g = assigned.groupBy(*KEY, "_flow_start")
    a = F.col("_from_a")
    size = F.col("size").cast("double")
    agg = g.agg(
        _first_packet().alias("_first"),
        F.count(F.lit(1)).alias("bidirectional_packets"),
        F.sum("size").alias("bidirectional_bytes"),
        F.min("ts_ms").alias("bidirectional_first_seen_ms"),
        F.max("ts_ms").alias("bidirectional_last_seen_ms"),
        F.count_if(a).alias("_n_a"),
        F.count_if(~a).alias("_n_b"),
        F.avg(size).alias("_mean"),
        F.stddev_samp(size).alias("_std"),
        F.avg(F.when(a, size)).alias("_mean_a"),
        F.stddev_samp(F.when(a, size)).alias("_std_a"),
        F.avg(F.when(~a, size)).alias("_mean_b"),
        F.stddev_samp(F.when(~a, size)).alias("_std_b"),
    )
    fa = F.col("_first") % 2 == 1

    def pick(x_a, x_b):
        return F.when(fa, F.col(x_a)).otherwise(F.col(x_b))

    def z(c):
        return F.coalesce(c, F.lit(0.0))

    return agg.select(
        "capture_id",
        F.shiftright("_first", 1).alias("first_packet_no"),
        pick("_a_ip", "_b_ip").alias("src_ip"),
        pick("_b_ip", "_a_ip").alias("dst_ip"),
        pick("_a_port", "_b_port").alias("src_port"),
        pick("_b_port", "_a_port").alias("dst_port"),
        "protocol",
        "_flow_start",
        F.col("bidirectional_packets").cast("bigint"),
        F.col("bidirectional_bytes").cast("bigint"),
        "bidirectional_first_seen_ms",
        "bidirectional_last_seen_ms",
        pick("_n_a", "_n_b").cast("bigint").alias("src2dst_packets"),
        pick("_n_b", "_n_a").cast("bigint").alias("dst2src_packets"),
        z(F.col("_mean")).alias("bidirectional_mean_ps"),
        z(F.col("_std")).alias("bidirectional_stddev_ps"),
        z(pick("_mean_a", "_mean_b")).alias("src2dst_mean_ps"),
        z(pick("_std_a", "_std_b")).alias("src2dst_stddev_ps"),
        z(pick("_mean_b", "_mean_a")).alias("dst2src_mean_ps"),
        z(pick("_std_b", "_std_a")).alias("dst2src_stddev_ps"),
        *KEY[2:],
    )


def flow_piat(assigned: DataFrame, bucket_ms: int = 10_000, max_flow_rows: int = 2_000_000) -> DataFrame:
    """Mean and sample deviation of inter-arrival times per flow: both ways, forward, reverse.

    Differences of consecutive packet times in (ts_ms, packet_no) order; no
    interval gives 0 and 0, one interval gives deviation 0.  A flow larger than
    ``max_flow_rows`` packets is scanned per ``bucket_ms`` time bucket.
    """
    flow = [*KEY, "_flow_start"]
    staged = assigned.select(*flow, "ts_ms", "packet_no", "_from_a").withColumn(
        "_pb", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("bigint")
    )
    if _largest_group(staged, flow) > max_flow_rows:
        # Previous packet time over the whole flow and within its direction, per time bucket.
        lagged = bucketed_lag(staged, flow, "_pb", "ts_ms", "_prev_all", tie_breakers=["packet_no"], max_rows=0)
        lagged = bucketed_lag(
            lagged, [*flow, "_from_a"], "_pb", "ts_ms", "_prev_dir", tie_breakers=["packet_no"], max_rows=0
        )
    else:
        w_all = Window.partitionBy(*flow).orderBy("ts_ms", "packet_no")
        w_dir = Window.partitionBy(*flow, "_from_a").orderBy("ts_ms", "packet_no")
        lagged = staged.withColumns(
            {"_prev_all": F.lag("ts_ms").over(w_all), "_prev_dir": F.lag("ts_ms").over(w_dir)}
        )
    diffs = lagged.select(
        *flow,
        "ts_ms",
        "packet_no",
        "_from_a",
        (F.col("ts_ms") - F.col("_prev_all")).cast("double").alias("_d"),
        (F.col("ts_ms") - F.col("_prev_dir")).cast("double").alias("_dd"),
    )
    a = F.col("_from_a")
    agg = diffs.groupBy(*flow).agg(
        _first_packet().alias("_first"),
        F.avg("_d").alias("_m"),
        F.stddev_samp("_d").alias("_s"),
        F.avg(F.when(a, F.col("_dd"))).alias("_ma"),
        F.stddev_samp(F.when(a, F.col("_dd"))).alias("_sa"),
        F.avg(F.when(~a, F.col("_dd"))).alias("_mb"),
        F.stddev_samp(F.when(~a, F.col("_dd"))).alias("_sb"),
    )

    def pick(x_a, x_b):
        return F.coalesce(F.when(F.col("_first") % 2 == 1, F.col(x_a)).otherwise(F.col(x_b)), F.lit(0.0))

    return agg.select(
        "capture_id",
        F.shiftright("_first", 1).alias("first_packet_no"),
        F.coalesce(F.col("_m"), F.lit(0.0)).alias("bidirectional_mean_piat_ms"),
        F.coalesce(F.col("_s"), F.lit(0.0)).alias("bidirectional_stddev_piat_ms"),
        pick("_ma", "_mb").alias("src2dst_mean_piat_ms"),
        pick("_sa", "_sb").alias("src2dst_stddev_piat_ms"),
        pick("_mb", "_ma").alias("dst2src_mean_piat_ms"),
        pick("_sb", "_sa").alias("dst2src_stddev_piat_ms"),
    )


def tag_application(flows: DataFrame, catalog: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """``application_name`` from the port catalog: (protocol, dst_port), else (protocol, src_port), else 'Unknown'.

    Catalog keys are unique, so no flow is repeated.  The catalog is broadcast
    when its row count is at most ``broadcast_limit``; otherwise it is joined
    by shuffle.
    """
    cat = catalog.select("protocol", "port", "application_name")
    small = cat.count() <= broadcast_limit
    c1 = cat.select(F.col("protocol").alias("_p1"), F.col("port").alias("_port1"), F.col("application_name").alias("_app_dst"))
    c2 = cat.select(F.col("protocol").alias("_p2"), F.col("port").alias("_port2"), F.col("application_name").alias("_app_src"))
    if small:
        c1, c2 = F.broadcast(c1), F.broadcast(c2)
    joined = flows.join(c1, (F.col("protocol") == F.col("_p1")) & (F.col("dst_port") == F.col("_port1")), "left").join(
        c2, (F.col("protocol") == F.col("_p2")) & (F.col("src_port") == F.col("_port2")), "left"
    )
    return joined.withColumn(
        "application_name", F.coalesce(F.col("_app_dst"), F.col("_app_src"), F.lit("Unknown"))
    ).drop("_p1", "_port1", "_app_dst", "_p2", "_port2", "_app_src")


def raw_flows(assigned: DataFrame, catalog: DataFrame) -> DataFrame:
    """The 22-field raw flow table with ids: flow_id is a 64-bit hash of (capture_id, first_packet_no)."""
    base = flow_table(assigned)
    piat = flow_piat(assigned)
    joined = base.join(piat, FLOW_KEY)
    tagged = tag_application(joined, catalog)
    return tagged.select(
        F.xxhash64("capture_id", "first_packet_no").alias("flow_id"),
        "capture_id",
        "first_packet_no",
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        "protocol",
        "application_name",
        "bidirectional_packets",
        "bidirectional_bytes",
        "bidirectional_first_seen_ms",
        "bidirectional_last_seen_ms",
        "bidirectional_mean_ps",
        "bidirectional_stddev_ps",
        "src2dst_mean_ps",
        "src2dst_stddev_ps",
        "dst2src_mean_ps",
        "dst2src_stddev_ps",
        "bidirectional_mean_piat_ms",
        "bidirectional_stddev_piat_ms",
        "src2dst_mean_piat_ms",
        "src2dst_stddev_piat_ms",
        "dst2src_mean_piat_ms",
        "dst2src_stddev_piat_ms",
    )
