"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq`` that orders the
log, a ``kind``, a ``role`` and a ``text``. The event kinds are:

- ``message`` starts a message, with optional initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the response and starts a new one, which later deltas may extend;
- ``delete`` removes the message until a later ``message``, ``edit`` or ``regenerate`` restores it.

Logs are shuffled once, by conversation and ``part``. A part is a range of turns, so a long conversation is replayed
and rendered across multiple tasks. Concatenating its parts in order gives the full conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

TURNS_PER_PART = 256

_RESET_EVENTS = ("message", "edit", "regenerate", "delete")
_MESSAGE_COLUMNS = (
    "conv_id",
    "bigint(turn) AS turn",
    "string(role) AS role",
    "string(text) AS text",
)
_ESCAPE = "&#"


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Markers and ``reserved`` tokens in a role or text are escaped by replacing their first character with a numeric
    character reference such as ``&#60;``. The escape prefix itself is also escaped, so escaping is reversible.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token in (self.opening, self.closing, *self.reserved):
            if not token or token[0] in "#;0123456789" or {"&", "\n"} & set(token):
                raise ValueError(
                    f"{token!r} could not be told from an escape or a line break"
                )
        for marker in (self.opening, self.closing):
            if {self.opening[0], self.closing[0]} & set(marker[1:]):
                raise ValueError(
                    f"{marker!r} could run into the text beside it, as it holds the start of a marker"
                )

    def _controls(self) -> dict[str, list[str]]:
        """Group control token suffixes by their token's first character, starting with the escape prefix."""
        suffixes_by_char = {}
        for token in (_ESCAPE, self.opening, self.closing, *self.reserved):
            suffixes_by_char.setdefault(token[0], []).append(token[1:])
        return suffixes_by_char

    def escape(self, text: Column) -> Column:
        for char, suffixes in self._controls().items():
            pattern = (
                f"{_escape_regex(char)}(?={'|'.join(map(_escape_regex, suffixes))})"
            )
            text = regexp_replace(text, pattern, f"{_ESCAPE}{ord(char)};")
        return text

    def unescape(self, text: Column) -> Column:
        for char in ("\n", *reversed(self._controls())):
            text = replace(text, lit(f"{_ESCAPE}{ord(char)};"), lit(char))
        return text

    def header(self, role: Column) -> Column:
        escaped_role = replace(self.escape(role), lit("\n"), lit(f"{_ESCAPE}10;"))
        return concat(lit(self.opening), escaped_role, lit("\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substring_index(rendered_turn, "\n", 1)
            text = substring(rendered_turn, length(role) + 2, length(rendered_turn))
            role = substring(role, len(self.opening) + 1, length(role))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _escape_regex(self.closing + "\n")), ""),
            parse_turn,
        )

    def masked(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped texts covered by the loss spans."""
        return transform(
            spans,
            lambda span: self.unescape(
                substring(formatted, span["start"] + 1, span["length"])
            ),
        )


def _repartition_by_conversation_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    part = expr(f"(turn - pmod(turn, {turns_per_part})) DIV {turns_per_part}")
    return df.withColumn("part", part).repartition("conv_id", "part")


def _replay_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    events = events.selectExpr(*_MESSAGE_COLUMNS, "message_id", "seq", "kind").filter(
        col("kind").isin("delta", *_RESET_EVENTS)
    )
    events = _repartition_by_conversation_part(events, turns_per_part)
    message_keys = ["conv_id", "part", "turn", "message_id"]
    is_delta = col("kind") == "delta"
    events = events.withColumn(
        "event", struct("seq", is_delta.alias("is_delta"), "kind", "text")
    )

    # Drop events that precede the latest reset before aggregating, so they are never collected.
    message_window = Window.partitionBy(*message_keys)
    events = events.withColumns(
        {
            "restart": F.max(when(~is_delta, col("event"))).over(message_window),
            "role": F.max(when(col("role").isNotNull(), struct("seq", "role"))).over(
                message_window
            )["role"],
        }
    )
    active_events = events.filter(
        "restart IS NULL OR (event >= restart AND restart.kind != 'delete')"
    )
    text = array_join(sort_array(collect_set("event"))["text"], "")
    return active_events.groupBy(*message_keys).agg(
        F.max("role").alias("role"), text.alias("text")
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    messages = messages.fillna("", ["role", "text"])
    footer = template.closing + "\n"
    messages = messages.withColumns(
        {"header": template.header(col("role")), "body": template.escape(col("text"))}
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    turn_length = length("header") + length("body") + len(footer)
    messages = messages.withColumn(
        "end",
        F.sum(turn_length).over(part_window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    body_length = length("body").cast("long")
    span = struct(
        (col("end") - len(footer) - body_length).alias("start"),
        body_length.alias("length"),
    )
    span = when(col("role").isin(*template.trained_roles), span)
    turn = struct(
        "end", concat("header", "body", lit(footer)).alias("marked"), span.alias("span")
    )
    return (
        messages.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            array_join("turns.marked", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def get_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log and return the final state of each non-deleted message.

    The output columns are ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``.

    Each message takes the latest non-null role among its events. Duplicate events are applied once. Events are ordered
    by ``seq``, nulls first, with ties broken by kind (deltas last) and then by text. Deltas with no start event still
    produce a message. Null text is treated as empty, and events with a null or unknown kind are ignored. Null ids and
    turns are valid grouping keys. An empty log returns no rows.
    """
    return _replay_events(events, turns_per_part).drop("part")


def format_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation and ``part``.

    ``formatted`` is the training text. ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code
    points, of each message body in ``formatted`` that belongs to a trained role, and covers nothing else.

    Null roles and texts are treated as empty, and text is never truncated. Messages that share a turn, including
    duplicates, are all rendered, ordered by role and text. Messages with a null turn form a final, null ``part``.
    A null ``conv_id`` is treated as a separate conversation. Empty input returns no rows.
    """
    return _render_messages(
        _repartition_by_conversation_part(
            messages.selectExpr(*_MESSAGE_COLUMNS), turns_per_part
        ),
        template,
    )


def format_logs(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay and render a log in one shuffle. Equivalent to ``get_final_messages`` followed by ``format_messages``."""
    return _render_messages(_replay_events(events, turns_per_part), template)
