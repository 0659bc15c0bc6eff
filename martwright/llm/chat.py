"""Chat templating that formats conversations as training text with a verified round trip.

Each rendered turn is parsed and compared with its input, with progressively stricter escaping until
they match. Ordinary text is left unchanged, and content cannot inject or terminate a turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martwright.functions.names import column
from martwright.llm.frames import join_lookup, sanitize_text, with_struct_fields
from martwright.operators.ordering import with_row_numbers
from martwright.session import checkpoint_with_metrics

Turn = tuple[str, str]

_FORMATTED_SCHEMA = (
    "text string, loss_spans array<struct<start: int, end: int>>, escaped_turns int"
)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"
# Estimated per-turn overhead in characters, so many empty turns still count toward the size limit.
_TURN_OVERHEAD = 64


class ChatSyntaxError(ValueError):
    """Raised when text does not follow a chat template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end separator)*``.

    Defaults to ChatML. Characters that conflict with the grammar are escaped as
    ``&#<code point>;``. Only ``&`` and the first character of each marker can be escaped; sequences
    for any other code point are treated as literal text.

    Attributes:
        reserved: Additional special tokens that must never appear unescaped in content.
        loss_roles: The roles whose text is included in the training loss.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (*self._controls, self.role_end):
            if not marker or re.match(r"[&;\d]|#(\d|\Z)", marker):
                raise ValueError(
                    f"The marker {marker!r} is empty or could begin inside an escape"
                )

    def render(self, turns: Sequence[Turn]) -> dict:
        """Return the ``text``, its ``loss_spans`` in code points, and the escaped turn count."""
        rendered = [self._render_turn(role, text) for role, text in turns]
        text = "".join(rendered)
        parsed_turns, spans = self.parse(text)
        if parsed_turns != list(turns):
            raise ChatSyntaxError(
                "The template's markers run into each other between turns"
            )
        return {
            "text": text,
            "loss_spans": [
                span for span, turn in zip(spans, turns) if turn[0] in self.loss_roles
            ],
            "escaped_turns": sum(
                output != self._frame(*turn) for output, turn in zip(rendered, turns)
            ),
        }

    def parse(self, text: str) -> tuple[list[Turn], list[tuple[int, int]]]:
        """Parse text into turns and their text spans, in a single pass without backtracking."""
        turns, spans, position = [], [], 0
        while position < len(text):
            if not text.startswith(self.turn_start, position):
                raise ChatSyntaxError(f"No turn starts at {position}")
            start = position + len(self.turn_start)
            control_match = self._control_pattern.search(text, start)
            end = control_match.start() if control_match else len(text)
            role, role_end, body = text[start:end].partition(self.role_end)
            if not role_end or not text.startswith(self.turn_end + self.separator, end):
                raise ChatSyntaxError(
                    f"The turn at {position} has no role or no proper end"
                )
            turns.append((self.unescape(role), self.unescape(body)))
            spans.append((end - len(body), end))
            position = end + len(self.turn_end) + len(self.separator)
        return turns, spans

    def unescape(self, content: str) -> str:
        """Decode the escape sequences in a turn's role or text."""
        return self._escape_pattern.sub(lambda match: chr(int(match[1])), content)

    def _render_turn(self, role: str, text: str) -> str:
        def escape(match: re.Match) -> str:
            return f"&#{ord(match[0])};"

        for role_pattern, text_pattern in self._conflicts:
            rendered = self._frame(
                role_pattern.sub(escape, role), text_pattern.sub(escape, text)
            )
            try:
                if self.parse(rendered)[0] == [(role, text)]:
                    return rendered
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError(
            "The template's markers run into each other within a turn"
        )

    def _frame(self, role: str, text: str) -> str:
        return f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}{self.separator}"

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    @property
    def _escapable(self) -> list[str]:
        return sorted({marker[0] for marker in ("&", self.role_end, *self._controls)})

    @cached_property
    def _control_pattern(self) -> re.Pattern:
        return re.compile(_regex_alternation(self._controls))

    @cached_property
    def _escape_pattern(self) -> re.Pattern:
        return re.compile(
            f"&#({_regex_alternation(str(ord(char)) for char in self._escapable)});"
        )

    @cached_property
    def _conflicts(self) -> list[tuple[re.Pattern, re.Pattern]]:
        """Return the (role, text) patterns to escape, from none to every escapable character."""
        escapes = [f"&#{ord(char)};" for char in self._escapable]
        never_match = re.compile(r"\A(?!)")
        return [(never_match, never_match)] + [
            (
                _first_char_pattern([*strings, self.role_end]),
                _first_char_pattern(strings),
            )
            for strings in (
                self._controls,
                [*self._controls, *escapes],
                self._escapable,
            )
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    most_characters: int = 1 << 22,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Apply a chat template to each conversation, given one input row per turn.

    Returns:
        The ID, ``part``, ``text``, ``loss_spans`` (end-exclusive code point ranges) and
        ``escaped_turns``. Each conversation produces one row with a null ``part``. A conversation
        larger than ``most_characters`` is never collected in a single task: it produces one row per
        turn, and concatenating them in ``part`` order gives the full text. Text is never truncated.
        A null role or text is treated as empty, and rows with a null ID form one conversation.
        Turns with a null order sort last, ties are broken by role and text, and duplicate rows are
        kept as separate turns. Empty input produces empty output.
    """
    order = column(order_column)
    role = sanitize_text(role_column)
    text = sanitize_text(text_column)
    turn = struct(
        order.isNull().alias("unordered"),
        order.alias("position"),
        role.alias("role"),
        text.alias("text"),
    )
    keyed_turns = turns.select(
        struct(column(id_column).alias("id")).alias("key"), turn.alias("turn")
    )
    size = F.sum(length("turn.role") + length("turn.text") + _TURN_OVERHEAD).alias(
        "size"
    )
    oversized_keys, metrics = checkpoint_with_metrics(
        keyed_turns.groupBy("key").agg(size).where(col("size") > most_characters),
        count=count("*"),
    )
    regular_turns = (
        join_lookup(keyed_turns, ["key"], oversized_keys, "left_anti")
        if metrics["count"]
        else keyed_turns
    )
    parts = regular_turns.groupBy("key").agg(
        lit(None).cast("bigint").alias("part"),
        sort_array(collect_list("turn")).alias("turns"),
    )
    if metrics["count"]:
        sort_keys = [col("key"), col("turn")]
        split_turns = with_row_numbers(
            join_lookup(keyed_turns, ["key"], oversized_keys, "left_semi"),
            sort_keys,
            "part",
        )
        parts = parts.unionByName(
            split_turns.select("key", "part", array("turn").alias("turns"))
        )

    def render(conversation: list[dict]) -> dict:
        return template.render([(turn["role"], turn["text"]) for turn in conversation])

    rendered = parts.withColumn(
        "result", _make_elementwise_udf(render, _FORMATTED_SCHEMA)(col("turns"))
    )
    return rendered.select(col("key.id").alias(id_column), "part", "result.*")


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and ``loss_text``, the unescaped text covered by the loss spans."""

    def parse_row(row: dict) -> dict:
        loss_segments = [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        loss_text = "".join(map(template.unescape, loss_segments))
        return {"turns": template.parse(row["text"])[0], "loss_text": loss_text}

    return with_struct_fields(
        formatted,
        _make_elementwise_udf(parse_row, _PARSED_SCHEMA)(struct("text", "loss_spans")),
    )


def _make_elementwise_udf(
    convert: Callable[..., dict], schema_ddl: str
) -> Callable[[Column], Column]:
    arrow_type = to_arrow_type(StructType.fromDDL(schema_ddl))

    def convert_batch(values: pa.Array) -> pa.Array:
        return pa.array([convert(value) for value in values.to_pylist()], arrow_type)

    return arrow_udf(convert_batch, schema_ddl)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _first_char_pattern(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex matching the first character of every occurrence, including overlaps."""
    return re.compile(f"(?={_regex_alternation(strings)}).", re.DOTALL)
