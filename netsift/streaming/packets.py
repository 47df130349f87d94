"""Flow assembly from a stream of decoded packet rows, conversation by conversation.

A conversation is one capture's traffic between two endpoints over one protocol.  Its packets may arrive
late, so they wait in the state until the newest one is ``lateness`` ahead of them: nothing that may still
come can then stand before them.  They are cut into flows in order of time, by the rules of the batch job.

A flow leaves the state in one of two ways, and only once.  Either a later packet of the conversation
shows that it ended, or nothing has arrived for the conversation during ``silence``: a timer then closes what
is left.  The timer runs on the clock of the machine, as captures of different days share a stream and
no packet announces the end of a capture.

Conversations are dealt over a fixed number of groups by hash, and each group has one state and one timer, set for its next
conversation to close.  A state for each conversation would cost far more than the few packets in it.

State, timers and progress are checkpointed.  After a restart every timer is set anew, for the time that the job
was down says nothing about the conversations.
"""

from __future__ import annotations

import pickle
import sys
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netsift.operators.assembly import KEY, with_endpoint_key
from netsift.schemas import PACKET_RECORD_SCHEMA
from netsift.sources.captures import IP_ETH_TYPES, epoch_ms

# Functions shipped to executors are pickled with this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = (
    "capture_id long, first_packet_no long, bidirectional_packets long, bidirectional_bytes long, "
    "bidirectional_first_seen_ms long, bidirectional_last_seen_ms long, src2dst_packets long, dst2src_packets long"
)
_OUTPUT = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]
_PACKET = ["ts_ms", "packet_no", "size", "_from_a"]
_PACKET_TYPE = np.dtype([(c, np.int64) for c in _PACKET])


def _in_order(new: np.ndarray, waiting: np.ndarray) -> np.ndarray:
    """Waiting and new packets in order of time, each once."""
    packets = np.concatenate([waiting, new])
    packets = packets[np.unique(packets["packet_no"], return_index=True)[1]]
    return packets[np.argsort(packets["ts_ms"], kind="stable")]


def cut_flows(packets: pd.DataFrame | np.ndarray, current: dict | None, idle_ms: int, active_ms: int) -> tuple[list[dict], dict | None]:
    """Flows that ended and the one still open, after more packets in order of time; ``current`` was open before."""
    times, numbers, sizes, from_a = (np.asarray(packets[c]) for c in _PACKET)
    ended, at = [], 0
    pauses = np.flatnonzero(np.diff(times) >= idle_ms) + 1
    while at < len(times):
        if current and (times[at] - current["last"] >= idle_ms or times[at] - current["first"] >= active_ms):
            ended.append(current)
            current = None
        if not current:
            current = {"first": int(times[at]), "packet_no": int(numbers[at]), "from_a": bool(from_a[at]), "packets": 0, "bytes": 0, "forward": 0}
        # The flow takes all packets up to the next long pause or the end of its time.
        pause = np.searchsorted(pauses, at, "right")
        end = min(int(pauses[pause]) if pause < len(pauses) else len(times), int(np.searchsorted(times, current["first"] + active_ms)))
        current["last"] = int(times[end - 1])
        current["packets"] += end - at
        current["bytes"] += int(sizes[at:end].sum())
        current["forward"] += int((from_a[at:end] == current["from_a"]).sum())
        at = end
    return ended, current


def _rows(flows: list[tuple[int, dict]]) -> pd.DataFrame:
    rows = [(capture_id, f["packet_no"], f["packets"], f["bytes"], f["first"], f["last"], f["forward"], f["packets"] - f["forward"]) for capture_id, f in flows]
    return pd.DataFrame(rows, columns=_OUTPUT)


def _by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, np.ndarray]]:
    rows = pd.concat(list(batches), ignore_index=True)
    packets = np.empty(len(rows), _PACKET_TYPE)
    for c in _PACKET:
        packets[c] = rows[c].to_numpy()
    for key, places in rows.groupby(KEY, sort=False).indices.items():
        yield key, packets[places]


def _assemble(idle_ms: int, active_ms: int, lateness_ms: int, silence_ms: int, run: str):
    def arrive(kept: dict, new: np.ndarray) -> list[dict]:
        """Flows of a conversation that its new packets show to have ended."""
        if kept["clock"] is not None:
            # Packets too late to be put in order are dropped, and so are replayed ones: these are as late, or their first copy still waits.
            new = new[new["ts_ms"] >= kept["clock"] - lateness_ms]
        waiting = _in_order(new, kept["waiting"])
        if not len(waiting):
            return []
        kept["clock"] = max(kept["clock"] or 0, int(waiting["ts_ms"][-1]))
        settled = int(np.searchsorted(waiting["ts_ms"], kept["clock"] - lateness_ms))
        flows, kept["flow"] = cut_flows(waiting[:settled], kept["flow"], idle_ms, active_ms)
        kept["waiting"] = waiting[settled:].copy()
        return flows

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now, ended = state.getCurrentProcessingTimeMs(), []
        last_run, talks = pickle.loads(state.get[0]) if state.exists else (run, {})
        if last_run != run:
            for kept in talks.values():
                kept["arrived"] = now
        if not state.hasTimedOut:
            for key, new in _by_conversation(batches):
                kept = talks.setdefault(key, {"clock": None, "waiting": np.empty(0, _PACKET_TYPE), "flow": None})
                kept["arrived"] = now
                ended += [(key[0], flow) for flow in arrive(kept, new)]
        for key in [key for key, kept in talks.items() if now - kept["arrived"] >= silence_ms]:
            kept = talks.pop(key)
            flows, last = cut_flows(kept["waiting"], kept["flow"], idle_ms, active_ms)
            ended += [(key[0], flow) for flow in [*flows, *([last] if last else [])]]
        if talks:
            state.update((pickle.dumps((run, talks)),))
            state.setTimeoutDuration(min(kept["arrived"] for kept in talks.values()) + silence_ms - now)
        elif state.exists:
            state.remove()
        if ended:
            yield _rows(ended)

    return step


def packet_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PACKET_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def start_flow_assembly_stream(
    spark: SparkSession,
    landing_path: str,
    listed_captures: DataFrame,
    out_path: str,
    checkpoint: str,
    idle_ms: int = 60_000,
    active_ms: int = 120_000,
    lateness_ms: int = 600_000,
    silence_ms: int = 600_000,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    groups: int = 1024,
) -> StreamingQuery:
    """Assemble flows from arriving packet rows of the listed captures; each is written once, when it has ended.

    ``silence_ms`` must be longer than the gaps in which a capture's packets are delivered.  With ``once``
    the job takes what has arrived and stops; otherwise it runs on, see :func:`wait_for_all_flows`.  ``groups`` is the number of
    states that the conversations are dealt over; it must not change between runs on one checkpoint.
    """
    rows = packet_stream(spark, landing_path, max_files_per_trigger).join(listed_captures.select("capture_id"), "capture_id", "left_semi")
    usable = F.col("eth_type").isin(*IP_ETH_TYPES) & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull() & F.col("protocol").isNotNull()
    ports = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("src_port", "dst_port")]
    typed = rows.filter(usable).select("capture_id", "packet_no", epoch_ms("ts").alias("ts_ms"), "src_ip", "dst_ip", "protocol", *ports, "size")
    dealt = with_endpoint_key(typed).select(F.pmod(F.xxhash64(*KEY), F.lit(groups)).alias("group"), *KEY, *_PACKET)
    flows = dealt.groupBy("group").applyInPandasWithState(
        _assemble(idle_ms, active_ms, lateness_ms, silence_ms, uuid.uuid4().hex),
        OUTPUT_SCHEMA,
        "state binary",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    writer = flows.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(once=True) if once else writer.trigger(processingTime="1 second")).start()


def wait_for_all_flows(query: StreamingQuery) -> None:
    """Return once the job has read everything that arrived and closed every flow."""
    while query.isActive:
        seen = query.lastProgress
        if seen and seen["numInputRows"] == 0 and all(s["numRowsTotal"] == 0 for s in seen["stateOperators"]):
            return
        time.sleep(0.5)
    if query.exception():
        raise query.exception()
