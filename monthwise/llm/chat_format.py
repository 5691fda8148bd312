"""Chat conversations as training text with a loss mask, and back.

A turn of the assistant is its text and ``</s>``; any other turn is
``[INST]``, the role, ``[TEXT]``, the text and ``[/INST]``. A control string
inside a role or text gets a backslash after its first character, one more if
it has some already, so that formatting can be undone exactly.

Texts are put together by columns: the lengths of all segments of a batch give
every segment's place in one buffer, and each column of segments is copied
there in one step. Turns of one conversation lie side by side, so the buffer
is the finished text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import chunks

ASSISTANT = "assistant"
#: Bytes of text put together at once; the places of their bytes take 16 times as much.
TOGETHER_BYTES = 4 << 20
_CONTROL = r"(/?INST\]|TEXT\]|/s>)"
_TURN = re.compile(r"\[INST\](.*?)\[TEXT\](.*?)\[/INST\]|(.*?)</s>", re.DOTALL)
_FORMATTED = "conv_id long, part int, text string, loss array<struct<start: int, end: int>>"
_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"([\[<])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    """Undo the escapes of a role or text."""
    return re.sub(r"([\[<])\\(\\*)" + _CONTROL, r"\1\2\3", text) if "\\" in text else text


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Join the columns' strings row by row in one buffer; also where each segment starts."""
    sizes = np.stack([pc.binary_length(c).to_numpy(zero_copy_only=False) for c in columns], axis=1).astype(np.int64)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    starts = ends - sizes
    buffer = np.empty(ends[-1, -1], np.uint8)
    for i, column in enumerate(columns):
        source = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        place = np.arange(offsets[0], offsets[-1]) + np.repeat(starts[:, i] - offsets[:-1], sizes[:, i])
        buffer[place] = source[offsets[0] : offsets[-1]]
    return buffer, [*starts.T, ends[:, -1]]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, part = None, 0
    for chunk in chunks(batches, "text", TOGETHER_BYTES):
        batch = chunk.combine_chunks().to_batches()[0]
        role = pc.fill_null(batch["role"], "")
        answer = pc.equal(role, ASSISTANT)
        opening, name, middle = (pc.if_else(answer, "", x) for x in ("[INST]", _escaped(role), "[TEXT]"))
        columns = [opening, name, middle, _escaped(batch["text"]), pc.if_else(answer, "</s>", "[/INST]")]
        buffer, starts = assemble(columns)
        ids = batch["conv_id"].to_numpy()
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        offsets = np.append(starts[0][first], len(buffer))
        text = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer))
        masked = np.flatnonzero(answer.to_numpy(zero_copy_only=False))
        base = np.repeat(offsets[:-1], np.diff(np.append(first, len(ids))))[masked]
        spans = pa.StructArray.from_arrays([pa.array((starts[k][masked] - base).astype(np.int32)) for k in (3, 4)], ["start", "end"])
        loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(masked, np.append(first, len(ids))).astype(np.int32)), spans)
        # A conversation that goes on in the next chunk goes on in its next part.
        parts = np.zeros(len(first), np.int32)
        parts[0] = part + 1 if conversation == ids[0] else 0
        conversation, part = ids[-1], int(parts[-1])
        yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(parts), text, loss], names=["conv_id", "part", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given one turn per row.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns without a conversation form one. Turns are ordered by ``turn``, nulls
    first, then by role and text; repeated turns stay. A null role or text
    counts as empty.

    Returns ``conv_id``, ``part``, ``text`` and ``loss``: the byte spans of the
    text that hold the assistant's words. A conversation is one row unless it
    is longer than a chunk; then its parts follow each other, so that no task
    needs to hold a whole conversation.
    """
    none = F.lit(-(1 << 63) + 1)
    turns = turns.select(F.coalesce("conv_id", none).alias("conv_id"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, _FORMATTED).withColumn("conv_id", F.nullif("conv_id", none))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, digest = pa.int64(), pa.string()
    schema = pa.schema({"conv_id": number, "n_turns": number, "turns_sha256": digest, "loss_chars": number, "loss_sha256": digest, "formatted_chars": number})
    open_row: list = []

    def closed(row: list) -> tuple:
        return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in row)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["part"] == 0:
                if open_row:
                    done.append(closed(open_row))
                open_row = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for turn in _TURN.finditer(row["text"]):
                role, text = (ASSISTANT, turn[3]) if turn[3] is not None else (unescape(turn[1]), turn[2])
                open_row[1] += 1
                open_row[2].update(f"{role}\n{unescape(text)}\n".encode())
            data = row["text"].encode()
            for span in row["loss"]:
                learned = unescape(data[span["start"] : span["end"]].decode())
                open_row[3] += len(learned)
                open_row[4].update(learned.encode())
            open_row[5] += len(row["text"])
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*done))), schema=schema)
    if open_row:
        yield pa.RecordBatch.from_pydict({name: [x] for name, x in zip(schema.names, closed(open_row))}, schema=schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the turns back and summarise each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text
    and newline of each turn), ``loss_chars`` and ``loss_sha256`` (of the text
    under the loss mask, escapes undone) and ``formatted_chars``.
    """
    return format_conversations(turns).mapInArrow(_read_back, _DIGESTS)
