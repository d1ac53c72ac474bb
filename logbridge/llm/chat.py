"""Chat formatting from event logs.

A chat service logs how each message came about: ``start`` names its role,
``delta`` appends streamed text, ``regenerate`` discards what was streamed so
far, ``edit`` replaces the text. Events are dealt out by message and sorted by
sequence, so one busy conversation spreads over many tasks and folding needs
memory for one message only.

Final messages are written as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. Control strings inside roles and texts are
escaped by a backslash between ``<`` and ``|`` and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

MESSAGE = "conv_id long, turn long, message_id long, role string, text string"


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final text of each message; its events arrive one after another, also across batches."""
    key, role, pieces = None, "", []
    for batch in batches:
        done = []
        for *message, kind, text, said_by in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if message != key:
                if key is not None:
                    done.append((*key, role, "".join(pieces)))
                key, role, pieces = message, "", []
            if kind == "start":
                role, pieces = said_by or "", []
            elif kind in ("edit", "regenerate"):
                pieces = [text or ""] if kind == "edit" else []
            elif kind == "delta":
                pieces.append(text or "")
        if done:
            yield _messages(done)
    if key is not None:
        yield _messages([(*key, role, "".join(pieces))])


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.string()] * 2
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["conv_id", "turn", "message_id", "role", "text"]
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from their events: (conv_id, turn, message_id, role, text).

    ``events`` has conv_id, turn, message_id, seq, kind, text and role. Repeated
    sequence numbers apply in the order of kind and text; unknown kinds and null
    texts add nothing. Messages without events do not exist.
    """
    key = ["conv_id", "turn", "message_id"]
    return (
        events.select(*key, "kind", "text", "role", "seq")
        .repartition(*key)
        .sortWithinPartitions(*key, "seq", "kind", "text")
        .select(*key, "kind", "text", "role")
        .mapInArrow(_fold, MESSAGE)
    )


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _restored(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_messages(messages: DataFrame) -> DataFrame:
    """Each message as it stands in the training text: (conv_id, turn, message_id, formatted, loss_start, loss_end).

    A conversation's text is its messages' ``formatted`` in the order of turn,
    then formatted text, then message_id. ``loss_start`` and ``loss_end``
    bound the characters to learn from: the text of assistant messages, else
    nothing. A line break inside a role is written as ``<|br|>``.
    """
    role = F.replace(_escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|br|>"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    body = _escaped(F.coalesce("text", F.lit("")))
    learnt = F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False))
    return messages.select(
        "conv_id",
        "turn",
        "message_id",
        F.concat(head, body, F.lit(CLOSE + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"),
        (F.length(head) + F.when(learnt, F.length(body)).otherwise(0)).alias("loss_end"),
    )


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation from its formatted messages, which arrive in order; keeps running hashes only."""
    state = None
    for batch in batches:
        done = []
        for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv != state[0]:
                if state:
                    done.append(state)
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, body = text[len(OPEN) : -len(CLOSE) - 1].split("\n", 1)
            role = _restored(role.replace("<|br|>", "\n"))
            learnt = _restored(text[start:end])
            state[1] += 1
            state[2].update(f"{role}\n{_restored(body)}\n".encode())
            state[3] += len(learnt)
            state[4].update(learnt.encode())
            state[5] += len(text)
        if done:
            yield _digests(done)
    if state:
        yield _digests([state])


def _digests(states: list[list]) -> pa.RecordBatch:
    rows = [[s.hexdigest() if hasattr(s, "hexdigest") else s for s in state] for state in states]
    return pa.RecordBatch.from_pylist([dict(zip((c.split()[0] for c in DIGEST.split(", ")), r, strict=True)) for r in rows])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and learnt text of each conversation, read back from its formatted messages.

    A digest needs a conversation's text in order, so one task reads all of a
    conversation; it streams and holds one batch at a time.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted", "message_id")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(_read_back, DIGEST)
    )
