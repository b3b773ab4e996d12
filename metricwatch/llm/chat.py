"""Chat formatting: rebuild conversations from their event log and render them with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is ``<|role|>``, a line feed, its text, ``<|end|>`` and a line feed.
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
#: Kinds of events: a whole message, a streamed piece of one, a replacement of its text, and a fresh start of its text.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
_TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string is left: ``\\`` is doubled and every ``|`` gets a ``\\`` in front."""
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_turn(role: str, text: str) -> str:
    return f"{OPEN}{escape(role)}{CLOSE}\n{escape(text)}{END}"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold_events(events: Iterable[tuple]) -> Iterator[tuple[int, str, str]]:
    """Final messages ``(conv_id, role, text)`` from events ``(conv_id, turn, kind, role, text)`` in order.

    A message or the first event of a turn opens a message; deltas add to its
    text, edits replace it and regenerations empty it for the deltas that
    follow.  A later event with a role sets the role.  One message is held at
    a time, however long the conversation.
    """
    key, role, parts = None, "", []
    for conv, turn, kind, event_role, text in events:
        if (conv, turn) != key or kind == MESSAGE:
            if key is not None:
                yield key[0], role, "".join(parts)
            key, role, parts = (conv, turn), event_role or "", [text or ""]
            continue
        role = event_role or role
        if kind == DELTA:
            parts.append(text or "")
        elif kind in (EDIT, REGENERATE):
            parts = [text or ""]
    if key is not None:
        yield key[0], role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, part, formatted, loss_start, loss_end)``: the final messages of every conversation, rendered in order.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and
    ``text``; other columns are ignored.  Turns are ordered by ``turn``, NULL
    last, the events of a turn by ``seq``, then by role and text.  NULL roles
    and texts are empty.  ``formatted`` is one turn; a conversation's text is
    its parts joined in order, so no row grows with a conversation.  The
    characters from ``loss_start`` to ``loss_end`` of a part are what a model
    learns to write, NULL for turns that are not the assistant's.
    """
    out = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                     ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            last, part = None, 0
            for conv, role, text in fold_events(_rows(batches)):
                part = part + 1 if conv == last else 0
                last = conv
                turn = render_turn(role, text)
                span = (turn.index("\n") + 1, len(turn) - len(END)) if role == LEARNED_ROLE else (None, None)
                yield conv, part, turn, *span
        return _batches(parts(), out)

    ordered = (events.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), F.col("seq").asc_nulls_last(), "role", "text"))
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "kind", "role", "text") \
        .mapInArrow(render, "conv_id long, part long, formatted string, loss_start long, loss_end long")


def conversation_digests(parts: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``, all read back from formatted parts."""
    out = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            last = None
            for conv, formatted, start, end in _rows(batches):
                if conv != last:
                    if last is not None:
                        yield last, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                    last, n, turns, loss_chars, loss, chars = conv, 0, sha256(), 0, sha256(), 0
                for role, text in read_turns(formatted):
                    n += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescape(formatted[start:end])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
                chars += len(formatted)
            if last is not None:
                yield last, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
        return _batches(digests(), out)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part") \
        .select("conv_id", "formatted", "loss_start", "loss_end") \
        .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                          "formatted_chars long")
