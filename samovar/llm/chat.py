"""Chat formatting: turns become training text with a loss mask, assembled column by column.

A turn is written as::

    <turn>assistant
    its text
    </turn>

so a line break stands before every real end mark.  In texts a backslash is
doubled and one is put before each ``<turn>`` and ``</turn>``; a mark inside a
text therefore always follows a backslash, and formatting can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.llm.words import bounded_slices, text_bytes

BEGIN, END = "<turn>", "</turn>"
SLICE_BYTES = 4 << 20
PART_SCHEMA = "conv_id long, part long, n_turns long, text string, loss array<struct<start: long, end: long>>"


def escape(column: pa.Array) -> pa.Array:
    """Mark control strings inside texts; null counts as empty."""
    column = pc.replace_substring(pc.fill_null(column, ""), "\\", "\\\\")
    for mark in (BEGIN, END):
        column = pc.replace_substring(column, mark, "\\" + mark)
    return column


def unescape(text: str) -> str:
    """Undo ``escape``; ``\\n`` is a line break inside a role."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text) if "\\" in text else text


def assemble(columns: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """Join strings row by row into one buffer, without making a Python object of any.

    Returns the buffer and where each string ends in it.  The lengths of all
    strings give their places; then every byte's source is computed and all
    are copied at once.
    """
    parts = [text_bytes(column) for column in columns]
    length = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    end = np.cumsum(length.ravel()).reshape(length.shape)
    out = np.empty(int(end[-1, -1]) if length.size else 0, np.uint8)
    for k, (data, offsets) in enumerate(parts):
        place = np.repeat(end[:, k] - length[:, k] - offsets[:-1], length[:, k])
        out[place + np.arange(len(data))] = data
    return pa.py_buffer(out), end


def format_turns(batch: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """Format ordered turns; each run of turns of one conversation gives one row, numbered from ``part``."""
    size = batch.num_rows
    same = lambda text: pa.array([text], pa.string()).take(pa.array(np.zeros(size, np.int64)))
    role = pc.replace_substring(escape(batch["role"]), "\n", "\\n")
    buffer, end = assemble([same(BEGIN), role, same("\n"), escape(batch["text"]), same(f"\n{END}\n")])
    conversations = pc.fill_null(batch["conv_id"], np.iinfo(np.int64).min).to_numpy()
    first = np.flatnonzero(np.append(True, conversations[1:] != conversations[:-1]))
    offsets = np.append(np.append(0, end[:, -1])[first], end[-1, -1])
    spoken = np.flatnonzero(pc.fill_null(pc.equal(batch["role"], "assistant"), False).to_numpy(zero_copy_only=False))
    run = np.searchsorted(first, spoken, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(end[spoken, 2] - offsets[run]), pa.array(end[spoken, 3] - offsets[run])], ["start", "end"])
    return pa.RecordBatch.from_pydict({
        "conv_id": batch["conv_id"].take(pa.array(first)),
        "part": np.arange(part, part + len(first)),
        "n_turns": np.diff(np.append(first, size)),
        "text": pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), buffer).cast(pa.string()),
        "loss": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(run, minlength=len(first)))), pa.int32()), spans),
    })


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of each conversation.

    ``turns`` has ``conv_id`` (long), ``turn`` (long), ``role`` and ``text``;
    equal turn numbers are ordered by role and text, nulls first.  Returns
    ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss``, the byte
    ranges of assistant texts.  Turns are sorted over the whole table and
    formatted where they lie, so a very long conversation is split over tasks
    and comes in several parts; most have one.  A null text is empty, a null
    role too; a null ``conv_id`` is a conversation like any other; repeated
    turns are all kept; further columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            yield (formatted := format_turns(batch, part))
            part += formatted.num_rows

    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(build, PART_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted part."""
    turns = (turn.removeprefix(BEGIN).split("\n", 1) for turn in text.split(f"\n{END}\n")[:-1])
    return [(unescape(role), unescape(said)) for role, said in turns]


class _Digest:
    """Running checksums of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, loss: list[dict]) -> None:
        for role, said in parse_turns(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        data = text.encode()
        for span in loss:
            said = unescape(data[span["start"] : span["end"]].decode())
            self.loss.update(said.encode())
            self.loss_chars += len(said)
        self.formatted_chars += len(text)


DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(conversation, digest: _Digest) -> dict:
        return {
            "conv_id": conversation, "n_turns": digest.n_turns, "turns_sha256": digest.turns.hexdigest(),
            "loss_chars": digest.loss_chars, "loss_sha256": digest.loss.hexdigest(), "formatted_chars": digest.formatted_chars,
        }

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in DIGEST_SCHEMA.split(", "))])
    current, digest = None, None
    for batch in bounded_slices(batches, "text", SLICE_BYTES):
        rows = []
        for conversation, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss"))):
            if digest is None or conversation != current:
                if digest is not None:
                    rows.append(row(current, digest))
                current, digest = conversation, _Digest()
            digest.add(text, loss)
        yield pa.RecordBatch.from_pylist(rows, schema)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([row(current, digest)], schema)


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from their text, to compare with the source.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line break, text
    and line break of each turn; ``loss_chars`` and ``loss_sha256`` of all
    text under the loss mask, unescaped; ``formatted_chars``.  A digest needs
    a conversation's parts in order, so one task reads them, a few at a time.
    """
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_digest, DIGEST_SCHEMA)
