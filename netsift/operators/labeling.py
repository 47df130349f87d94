"""Ground-truth labels and coverage: which flows an attack interval overlaps.

A flow is an attack (label 1) when some truth row has the same source port,
destination port and protocol and its interval overlaps the flow's lifetime,
both bounds inclusive.

Neither job forms pairs of flows and intervals, whose number grows with the square of the
rows of a busy port.  Both sweep over the times of a key instead:

* A flow overlaps an interval if, among those that begin by its end, the latest end is not
  before its start.  That is one running maximum.
* An interval overlaps the flows that begin by its end, less those that end before its start.
  These are two running counts, fed with one row per key and millisecond.

Where addresses must match too, a truth row gives both, one or none of them.  Each of these four
patterns is a key of its own, and a flow takes part under all four.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.prefix import DEFAULT_MAX_ROWS, bucketed_running_max, bucketed_running_sum

_PORTS = ["src_port", "dst_port", "protocol"]
_ADDRESSES = ["src_ip", "dst_ip"]
_KEY = ["rule", *_PORTS, *_ADDRESSES]
_BUCKET_MS = 3_600_000


def _keys(rule: str, addresses=(None, None), swapped: bool = False):
    """A key as a struct; an address that any value fits is null."""
    ports = ["dst_port", "src_port", "protocol"] if swapped else _PORTS
    named = [F.col(c).alias(n) for c, n in zip(ports, _PORTS)]
    hosts = [(F.col(a) if a else F.lit(None).cast("string")).alias(n) for a, n in zip(addresses, _ADDRESSES)]
    return F.struct(F.lit(rule).alias("rule"), *named, *hosts)


def _flow_keys(rules: list[str]) -> list:
    keys = [_keys("ports")] if "ports" in rules else []
    keys += [_keys("reversed", swapped=True)] if "reversed" in rules else []
    return keys + ([_keys("addresses", a) for a in product(("src_ip", None), ("dst_ip", None))] if "addresses" in rules else [])


def _truth_keys(rules: list[str]) -> list:
    return [_keys(r, _ADDRESSES if r == "addresses" else (None, None)) for r in rules]


def _under_keys(df: DataFrame, keys: list, *columns) -> DataFrame:
    return df.select(F.explode(F.array(*keys)).alias("k"), *columns).select("k.*", *[c for c in df.select(*columns).columns])


def _with_truth(flows: DataFrame, truth: DataFrame) -> DataFrame:
    """The flows whose key some truth row has."""
    known = truth.select(*[F.col(c).alias(f"_{c}") for c in _KEY]).distinct()
    return flows.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _KEY], "left_semi")


def _bucket(time: str):
    return F.floor(F.col(time) / _BUCKET_MS).cast("bigint")


def label_flows(
    flows: DataFrame, truth: DataFrame, match_ips: bool = False, keep: list[str] | None = None, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """``flow_id``, any ``keep`` columns, and ``label`` (int 0/1) for every flow.

    Flow ids must be unique.  With ``match_ips`` a truth row's non-null ``src_ip`` and ``dst_ip`` must
    also equal the flow's; null addresses match any flow.  Keys with more than ``max_rows`` flows
    and intervals are swept per hour.
    """
    rules = ["addresses" if match_ips else "ports"]
    intervals = _under_keys(
        truth, _truth_keys(rules), F.col("first_timestamp_ms").alias("time"), F.col("last_timestamp_ms").alias("until"),
        F.lit(None).cast("bigint").alias("flow_id"), F.lit(None).cast("bigint").alias("since"),
    )
    seen = _under_keys(
        flows, _flow_keys(rules), F.col("bidirectional_last_seen_ms").alias("time"), F.lit(None).cast("bigint").alias("until"),
        "flow_id", F.col("bidirectional_first_seen_ms").alias("since"),
    )
    rows = intervals.unionByName(_with_truth(seen, intervals)).withColumn("bucket", _bucket("time"))
    # Intervals come first among rows of the same time: the bounds are inclusive.
    order = ["time", F.col("flow_id").isNotNull()]
    swept = bucketed_running_max(rows, _KEY, "bucket", order, "until", "latest", max_rows=max_rows)
    attacks = swept.filter("latest >= since").select("flow_id").distinct().withColumn("label", F.lit(1))
    labeled = flows.select("flow_id", *(keep or [])).join(attacks, "flow_id", "left")
    return labeled.withColumn("label", F.coalesce("label", F.lit(0)))


def add_labels(flows: DataFrame, truth: DataFrame, match_ips: bool = False) -> DataFrame:
    """All columns of ``flows`` plus ``label`` (the labeled stage)."""
    return label_flows(flows, truth, match_ips, keep=[c for c in flows.columns if c != "flow_id"])


def truth_coverage(truth: DataFrame, flows: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """How many flows each attack interval marks: one row per ``truth_id``, with its ``attack_type``.

    ``flows`` counts those that the interval labels as attacks, ``flows_same_ips`` those of them that
    also have its addresses (a null one fits any), and ``reversed_flows`` those it would
    label if their ports were swapped.  A flow counts in every interval it overlaps.
    """
    rules = ["ports", "addresses", "reversed"]
    first, last = F.col("bidirectional_first_seen_ms"), F.col("bidirectional_last_seen_ms")
    zero, nobody = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    bounds = truth.select(
        "truth_id", *_PORTS, *_ADDRESSES,
        # At its first moment an interval asks how many flows have ended before, at its last one how many have begun.
        F.explode(F.array(F.struct(F.col("first_timestamp_ms").alias("time"), F.lit(0).alias("turn")), F.struct(F.col("last_timestamp_ms").alias("time"), F.lit(2).alias("turn")))).alias("b"),
    )
    asked = _under_keys(bounds, _truth_keys(rules), "b.time", "b.turn", zero.alias("begun"), zero.alias("ended"), "truth_id")

    # After a clock step a flow can end before it begins; these few are matched directly.
    ordered, inverted = flows.filter(first <= last), flows.filter(first > last)
    ends = F.array(
        F.struct(first.alias("time"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(last.alias("time"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )
    seen = _with_truth(_under_keys(ordered, _flow_keys(rules), ends.alias("ends")), asked).select(*_KEY, F.explode("ends").alias("e"))
    seen = seen.groupBy(*_KEY, F.col("e.time").alias("time")).agg(F.sum("e.begun").alias("begun"), F.sum("e.ended").alias("ended"))
    rows = asked.unionByName(seen.withColumns({"turn": F.lit(1), "truth_id": nobody})).withColumn("bucket", _bucket("time"))
    swept = bucketed_running_sum(rows, _KEY, "bucket", ["time", "turn"], ["begun", "ended"], ["begun_by", "ended_by"], max_rows=max_rows)
    counts = swept.filter("truth_id is not null").select("truth_id", "rule", F.when(F.col("turn") == 2, F.col("begun_by")).otherwise(-F.col("ended_by")).alias("n"))

    spans = _under_keys(truth, _truth_keys(rules), "truth_id", "first_timestamp_ms", "last_timestamp_ms").alias("t")
    odd = _under_keys(inverted, _flow_keys(rules), first.alias("since"), last.alias("until")).alias("f")
    same_key = [F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in _KEY]
    direct = spans.join(odd, [*same_key, F.col("first_timestamp_ms") <= F.col("until"), F.col("last_timestamp_ms") >= F.col("since")])
    counts = counts.unionByName(direct.select("truth_id", "t.rule", F.lit(1).cast("bigint").alias("n")))
    found = counts.groupBy("truth_id").agg(*[F.sum(F.when(F.col("rule") == r, F.col("n"))).alias(f"_{r}") for r in rules])
    names = {"_ports": "flows", "_addresses": "flows_same_ips", "_reversed": "reversed_flows"}
    return truth.select("truth_id", "attack_type").join(found, "truth_id", "left").select(
        "truth_id", "attack_type", *[F.coalesce(F.col(c), zero).alias(n) for c, n in names.items()]
    )
