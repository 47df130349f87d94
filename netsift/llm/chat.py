"""Formats conversations for training by a template, and reads formatted conversations back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.chat_template import compile_template

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Marks every turn; a model learns to write what assistants say.
TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + TEXT + "{% if m.role == 'assistant' %}"
    "{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}"
)
_MARKS = re.compile(f"({'|'.join(map(re.escape, (TURN, TEXT, END)))})")
_LONGEST_PART = 1 << 16
_FORMATTED = "conv_id long, part int, formatted string, trained array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """``text`` without any ``<|``, so that no part of it reads as a mark; ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            yield from batch.slice(at, 100).to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations as training text: conv_id, part, formatted, trained.

    ``turns`` has conv_id, turn, role and text.  Turns stand in order of ``turn`` (null first), ties in
    order of role and text; a null role or text is empty.  Rows whose conv_id is null are one conversation.
    A long conversation has several parts, numbered from 0, that never cut a turn's text.  ``trained`` has
    the spans of a part that a model learns to write, in characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})

        def batch(conv_id: int | None, part: int, pieces: list[str], spans: list[dict]) -> pa.RecordBatch:
            kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            columns = [pa.array([conv_id], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(pieces)]), pa.array([spans], kind)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "formatted", "trained"])

        for conv_id, messages in groupby(_rows(batches), lambda row: row["conv_id"]):
            part, length, pieces, spans = 0, 0, [], []
            for text, trained in render({"messages": messages}):
                if length and length + len(text) > _LONGEST_PART:
                    yield batch(conv_id, part, pieces, spans)
                    part, length, pieces, spans = part + 1, 0, [], []
                if trained:
                    spans.append({"start": length, "end": length + len(text)})
                pieces.append(text)
                length += len(text)
            yield batch(conv_id, part, pieces, spans)

    empty = F.lit("")
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    # All turns of a conversation pass through one task, one at a time.
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, _FORMATTED)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: per conversation, its turns and what a model learns to write.

    Gives conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn), loss_chars, loss_sha256
    and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_rows(batches), lambda row: row["conv_id"]):
            turns, learned, n_turns, n_learned, n_chars = sha256(), sha256(), 0, 0, 0
            for part in parts:
                text = part["formatted"]
                n_chars += len(text)
                for piece in _MARKS.split(text):
                    if piece == TURN:
                        n_turns += 1
                    elif piece in (TEXT, END):
                        turns.update(b"\n")
                    else:
                        turns.update(unescape(piece).encode())
                for span in part["trained"]:
                    said = unescape(text[span["start"] : span["end"]])
                    n_learned += len(said)
                    learned.update(said.encode())
            row = [conv_id, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds)))
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(run, kind)
