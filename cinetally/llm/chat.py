"""Reconstruct conversations from event logs and format them for training.

A log has the columns ``conv_id, turn, seq, kind, role, text``; others are ignored. ``seq`` orders
the events of a conversation, and ``kind`` determines how an event affects its turn:

``message``     adds a message. This is the default for a null kind; unknown kinds are ignored.
``delta``       appends streamed text to the turn's last message.
``edit``        replaces that message's text.
``regenerate``  replaces the text too, and discards events logged so far for all later turns.
``delete``      removes that message.

A delta, edit or regenerate event with no message to update creates one. Null text is treated as
empty, a null role keeps the message's role or defaults to empty, a null turn sorts last, and null
ids form one conversation. Identical events with the same ``seq`` are deduplicated. Events without
a ``seq`` sort first in their turn and are never deduplicated. Ties are broken by kind, role and
text. An empty log produces no rows.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, floor, lit, when

from cinetally.llm.chat_template import parse_turns, render_turn, unescape
from cinetally.llm.tasks import map_tuples

# Conversations above these limits are split across tasks (turns) and output rows (characters).
TURNS_PER_PART = 256
CHARS_PER_ROW = 100_000
TRAINED_ROLE = "assistant"

_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, piece int, is_whole boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


class _Event(NamedTuple):
    conv_id: int | None
    part: int | None
    turn: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None


def to_event_log(conversations: DataFrame) -> DataFrame:
    """Convert final ``conv_id, turn, role, text`` rows to a log with one message event per row."""
    null_seq = lit(None).cast("bigint").alias("seq")
    kind = lit("message").alias("kind")
    return conversations.select("conv_id", "turn", null_seq, kind, "role", "text")


def format_chats(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    chars_per_row: int = CHARS_PER_ROW,
) -> DataFrame:
    """Replay an event log and render the final messages with the chat template.

    Returns ``conv_id, part, piece, is_whole, text, loss_spans``. The spans are the code point
    ranges of the assistant's messages in ``text``. Most conversations fit in one row, flagged
    ``is_whole``. Very long ones are split at turn boundaries; order their rows by ``part``
    (nulls last) and ``piece``.
    """
    log = events.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        coalesce("kind", lit("message")).alias("kind"),
        "role",
        "text",
    ).filter(col("kind").isin(*_EVENT_KINDS))
    sort_keys = [
        col("kind").isNotNull(),
        asc_nulls_last("turn"),
        "seq",
        "kind",
        "role",
        "text",
    ]
    sorted_log = (
        log.unionByName(_build_part_headers(log), allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *sort_keys)
    )
    return map_tuples(
        sorted_log, _format_parts, _FORMATTED_SCHEMA, chars_per_row=chars_per_row
    )


def summarize_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations, and hash their turns and the text in their loss spans.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. SHA-256
    is sequential, so the rows of a split conversation stream through one task in small batches.
    """
    rows = formatted.select(
        "conv_id", "text", "loss_spans", "is_whole", "part", "piece"
    )
    split_df = (
        rows.filter(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"), "piece")
    )
    whole_df = rows.filter("is_whole")
    return map_tuples(whole_df, _summarize_partition, _SUMMARY_SCHEMA).union(
        map_tuples(split_df, _summarize_partition, _SUMMARY_SCHEMA)
    )


def _build_part_headers(log: DataFrame) -> DataFrame:
    """Return each part's last regenerate ``seq`` from earlier parts, for multi-part chats only."""
    last_regenerate_seq = F.max(when(col("kind") == "regenerate", col("seq"))).alias(
        "seq"
    )
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy(asc_nulls_last("part"))
    preceding_parts = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        log.groupBy("conv_id", "part")
        .agg(last_regenerate_seq)
        .withColumns(
            {
                "seq": F.max("seq").over(preceding_parts),
                "parts": count("*").over(conv_window),
            }
        )
        .filter(col("parts") > 1)
        .drop("parts")
    )


def _format_parts(rows: Iterable[tuple], chars_per_row: int) -> Iterator[tuple]:
    for (conv_id, part), events in groupby(map(_Event._make, rows), itemgetter(0, 1)):
        first = next(events)
        has_header = first.kind is None
        messages = (
            _replay_events(events, first.seq)
            if has_header
            else _replay_events(chain([first], events), None)
        )
        piece, buffer, spans, length = 0, [], [], 0
        for role, text in messages:
            if length >= chars_per_row:
                yield conv_id, part, piece, False, "".join(buffer), spans
                piece = piece + 1
                buffer = []
                spans = []
                length = 0
            prefix, body, suffix = render_turn(role, text)
            if role == TRAINED_ROLE:
                spans.append((length + len(prefix), length + len(prefix) + len(body)))
            buffer += [prefix, body, suffix]
            length += len(prefix) + len(body) + len(suffix)
        yield conv_id, part, piece, piece == 0 and not has_header, "".join(
            buffer
        ), spans


def _replay_events(
    events: Iterable[_Event], last_regenerate_seq: int | None
) -> Iterator[tuple[str, str]]:
    """Yield each final message's role and text, given the last regeneration in earlier turns."""
    for _, turn_events in groupby(events, attrgetter("turn")):
        min_seq, previous = last_regenerate_seq, None
        role, fragments = None, []
        for event in turn_events:
            if event.seq is not None:
                if event == previous or (min_seq is not None and event.seq < min_seq):
                    continue
                if event.kind == "regenerate":
                    last_regenerate_seq = event.seq
            previous = event
            if event.kind == "message" and fragments:
                yield role or "", "".join(fragments)
            if event.kind in ("message", "delete"):
                role = None
            if event.kind != "delta":
                fragments = []
            if event.kind != "delete":
                role = role if event.role is None else event.role
                fragments.append(event.text or "")
        if fragments:
            yield role or "", "".join(fragments)


def _summarize_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans, *_ in pieces:
            formatted_chars += len(formatted)
            for role, text in parse_turns(formatted):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in spans:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_chars += len(text)
                loss_hash.update(text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
