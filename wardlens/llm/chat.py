"""Chat formatting whose output is proven to parse back into the turns it came from.

Each turn is rendered, read again by the template's parser and compared with its source. Where the
two differ, the content conflicts with the grammar and is rendered again with more escaping. Most
texts therefore stay exactly as they were written. Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wardlens.llm.columns import let, sanitise_utf8

ESCAPE_CHAR = "\\"
BLOCK_CHARS = 1024


class EscapeMode(IntEnum):
    """What gets a backslash, in the order in which it is tried. The last one always parses."""

    NOTHING = 0
    MARKERS = 1
    SPECIAL_CHARACTERS = 2


@dataclass(frozen=True)
class FieldGrammar:
    """The grammar of a role or a text: anything up to the first marker that is not escaped.

    The special characters are the backslash and the first character of each marker. A backslash
    escapes a special character; before any other it is ordinary content.
    """

    markers: tuple[str, ...]

    @property
    def pattern(self) -> str:
        """Possessive, so that matching neither backtracks nor recurses on long texts."""
        special = self._special
        return rf"((?:[^{special}]++|\\[{special}]|(?!{self._any_marker}).)*+)"

    def escape(self, content: Column, level: EscapeMode) -> Column:
        """Write content at one level of escaping."""
        if level is EscapeMode.NOTHING:
            return content
        conflict = (
            self._any_marker if level is EscapeMode.MARKERS else f"[{self._special}]"
        )
        return regexp_replace(content, conflict, r"\\$0")

    def unescape(self, written: Column) -> Column:
        """Read content back, whatever its level of escaping."""
        return regexp_replace(written, rf"\\([{self._special}])", "$1")

    @property
    def _special(self) -> str:
        return _escape_regex(
            ESCAPE_CHAR + "".join(marker[0] for marker in self.markers)
        )

    @property
    def _any_marker(self) -> str:
        return "|".join(map(_escape_regex, self.markers))


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as opening, role, separator, text, closing and a line feed."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if any(not marker or ESCAPE_CHAR in marker for marker in self.role.markers):
            raise ValueError("A marker must not be empty or contain a backslash")

    @property
    def role(self) -> FieldGrammar:
        """The grammar of a role."""
        return FieldGrammar((self.opening, self.separator, self.closing))

    @property
    def text(self) -> FieldGrammar:
        """The grammar of a text."""
        return FieldGrammar((self.opening, self.closing))

    def render(self, role: Column, text: Column, level: EscapeMode) -> Column:
        """One turn as the three parts before, in and after its text."""
        header = concat(
            lit(self.opening), self.role.escape(role, level), lit(self.separator)
        )
        return array(header, self.text.escape(text, level), lit(self.closing + "\n"))

    def parse(self, formatted: Column) -> Column:
        """The ``(role, text)`` of each turn, up to the first place that breaks the grammar."""
        opening, separator, closing = map(_escape_regex, self.role.markers)
        turn = lit(
            rf"(?s)\G{opening}{self.role.pattern}{separator}{self.text.pattern}{closing}\n"
        )
        return zip_with(
            regexp_extract_all(formatted, turn, 1),
            regexp_extract_all(formatted, turn, 2),
            lambda role, text: _make_turn_struct(
                self.role.unescape(role), self.text.unescape(text)
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as one training example per conversation.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (code points, end exclusive, of
    the texts of ``loss_roles``) and ``n_escaped_turns``. The finished example is parsed once more,
    and the job fails rather than return one that differs from its source.

    An example is one row, so it must fit in a task. ``turns_per_part`` cuts conversations of any
    length into parts by turn number; without it, ``part`` is 0.

    A null role or text is empty. Turns without a number come last, and ties are ordered by role
    and text. Repeated rows are repeated turns. Rows without ``conv_id`` form one conversation.
    Bytes that are not UTF-8 become U+FFFD. Other columns are ignored, and no rows give no examples.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    role = col("role")
    text = col("text")
    written = col("written")
    source = _make_turn_struct(role, text)

    def if_it_parses(level: EscapeMode) -> Column:
        attempt = template.render(role, text, level)
        return when(template.parse(array_join(attempt, "")) == array(source), attempt)

    earlier = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rendered = array_join(written, "")
    start = coalesce(F.sum(length(rendered)).over(earlier), lit(0)) + length(written[0])
    span = struct("start", (col("start") + length(written[1])).alias("end"))
    verbatim = template.render(role, text, EscapeMode.NOTHING)
    examples = (
        turns.select(
            "conv_id",
            part.alias("part"),
            "turn",
            sanitise_utf8("role"),
            sanitise_utf8(),
        )
        .repartition("conv_id", "part")
        .withColumn("written", coalesce(*map(if_it_parses, EscapeMode)))
        .withColumn("start", start)
        .groupBy("conv_id", "part")
        .agg(
            array_join(_collect_ordered(rendered), "").alias("formatted"),
            _collect_ordered(source).alias("source"),
            sort_array(collect_list(when(role.isin(*loss_roles), span))).alias(
                "loss_spans"
            ),
            count_if(written != verbatim).alias("n_escaped_turns"),
        )
    )
    verified = when(
        template.parse(col("formatted")) == col("source"), col("formatted")
    ).otherwise(
        raise_error(format_string("Conversation %s does not parse back", "conv_id"))
    )
    return examples.withColumn("formatted", verified).drop("source")


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """What an example's ``loss_spans`` cover in ``formatted``, unescaped and joined."""

    def covered(blocks: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        first, last = ((at / BLOCK_CHARS).cast("int") for at in (start, end))
        nearby = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return template.text.unescape(
            nearby.substr(start % BLOCK_CHARS + 1, end - start)
        )

    # A code point is found by counting from the start, so each span starts from its own block.
    blocks = regexp_extract_all("formatted", lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    texts = let(
        blocks, lambda cut: transform("loss_spans", lambda span: covered(cut, span))
    )
    return array_join(texts, "")


def _collect_ordered(value: Column) -> Column:
    return sort_array(collect_list(struct("start", value.alias("value"))))["value"]


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_regex(literal: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
