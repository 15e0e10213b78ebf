"""Format conversations for chat training and mark the text that the loss covers.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
and a line break.  ``<|`` inside a role or text gets a backslash (``<\\|``),
and existing backslashes there one more, so control strings stand only where
the template puts them and the original text can be restored.

A batch of conversations is assembled as bytes: segment lengths give offsets,
and all headers and contents are copied to their places in one output buffer.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import with_columns

BEGIN, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Roles also keep their line breaks apart from the template's."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.S)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts and the length of each."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.empty(0, np.uint8)
    return data, np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted conversations of ``turns`` turns each, and where each turn's text begins and ends in its conversation."""
    role_bytes, role_size = _bytes(_escape_roles(roles))
    text_bytes, text_size = _bytes(escape(texts))
    size = role_size + text_size + len(BEGIN) + len(BREAK) + len(END)
    ends = np.concatenate([[0], np.cumsum(size)])
    at = ends[:-1]
    out = np.empty(ends[-1], np.uint8)

    def fixed(mark: bytes, where: np.ndarray) -> None:
        out[where[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)

    def scattered(data: np.ndarray, lengths: np.ndarray, where: np.ndarray) -> None:
        out[np.arange(len(data)) + np.repeat(where - (np.cumsum(lengths) - lengths), lengths)] = data

    role_at = at + len(BEGIN)
    text_at = role_at + role_size + len(BREAK)
    fixed(BEGIN, at)
    scattered(role_bytes, role_size, role_at)
    fixed(BREAK, role_at + role_size)
    scattered(text_bytes, text_size, text_at)
    fixed(END, text_at + text_size)
    bounds = ends[np.concatenate([[0], np.cumsum(turns)])]
    texts = pa.Array.from_buffers(pa.large_string(), len(turns), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    begins = text_at - np.repeat(bounds[:-1], turns)
    return texts.cast(pa.string()), begins, begins + text_size


def format_conversations(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    loss_role: str = LOSS_ROLE,
) -> DataFrame:
    """One row per conversation: its id, the formatted text and the loss mask.

    ``loss`` lists the byte ranges of the texts that ``loss_role`` says.  Turns
    follow their number, those without one first; equal numbers are ordered by
    role and text, and repeated rows stay.  Null roles and texts count as empty; rows with a null
    conversation id form one conversation.  A conversation must fit in a row.
    """
    turns = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(turns)).alias("turns"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        said = batch["turns"].flatten()
        n = pc.list_value_length(batch["turns"]).to_numpy().astype(np.int64)
        formatted, begins, ends = assemble(said.field("role"), said.field("text"), n)
        masked = pc.equal(said.field("role"), loss_role).to_numpy(zero_copy_only=False)
        conversation = np.repeat(np.arange(len(n)), n)[masked]
        spans = pa.StructArray.from_arrays([pa.array(begins[masked]), pa.array(ends[masked])], ["start", "end"])
        bounds = np.searchsorted(conversation, np.arange(len(n) + 1)).astype(np.int32)
        return [formatted, pa.ListArray.from_arrays(pa.array(bounds), spans)]

    return with_columns(grouped, "formatted string, loss array<struct<start:bigint,end:bigint>>", run).drop("turns")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, as they were before formatting."""
    begin, end = BEGIN.decode(), END.decode()
    turns = [part.removesuffix(end).partition("\n") for part in formatted.split(begin)[1:]]
    return [(_unescape_role(role), unescape(text)) for role, _, text in turns]


def conversation_report(rows: DataFrame) -> DataFrame:
    """Format conversations and describe each one as read back from its formatted text and loss mask."""
    import hashlib

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for formatted, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist()):
            turns = read_turns(formatted)
            raw = formatted.encode()
            learned = "".join(unescape(raw[s["start"]: s["end"]].decode()) for s in loss)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        return [pa.array(c) for c in zip(*out)] if out else [pa.array([], t) for t in (pa.int64(), pa.string()) * 2 + (pa.int64(),)]

    columns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return with_columns(format_conversations(rows), columns, run).drop("formatted", "loss")
