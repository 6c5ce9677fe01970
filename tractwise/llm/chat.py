"""Render conversations for training with a lossless round trip, using only Spark SQL.

A message may contain the template's own control strings, which would be parsed as extra turns. To
prevent this, each turn is rendered, parsed and compared with its source, at increasing escape levels
until the two match. Most turns need no escaping and are left unchanged. The assembled conversation
is then validated with a final round trip.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.parsing import evaluate_once

# Escape levels, from least to most aggressive. Escapes are numeric character references.
AS_WRITTEN, CONTROLS_ESCAPED, FULLY_ESCAPED = LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``begin``, then each turn's text wrapped in the two ``marks`` of its role.

    For any other role, the role name and text are delimited by the three ``other`` markers. Rendered
    names and texts must not contain control strings, and each role needs a unique closing marker.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> list[str]:
        """The template's distinct, non-empty control strings."""
        role_markers = (marker for pair in self.marks.values() for marker in pair)
        return [
            marker
            for marker in dict.fromkeys((self.begin, *role_markers, *self.other))
            if marker
        ]

    def escape(self, text: Column, level: int) -> Column:
        """Escape text at one of the ``LEVELS``, encoding the first character of control strings."""
        targets = ["&"] * (level >= FULLY_ESCAPED) + self.controls * (
            level >= CONTROLS_ESCAPED
        )
        for target in targets:
            text = F.replace(
                text, F.lit(target), F.lit(f"&#{ord(target[0])};{target[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Decode the character references that ``escape`` produces."""
        for char in dict.fromkeys([*(control[0] for control in self.controls), "&"]):
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return text

    def render_turn(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn as a struct of ``opening``, ``body``, ``closing`` and escape ``level``."""
        role_prefix, role_suffix, closing = map(F.lit, self.other)
        opening = F.concat(role_prefix, self.escape(role, level), role_suffix)
        for name, (prefix, suffix) in self.marks.items():
            opening = F.when(role == name, prefix).otherwise(opening)
            closing = F.when(role == name, suffix).otherwise(closing)
        return F.struct(
            opening.alias("opening"),
            self.escape(text, level).alias("body"),
            closing.alias("closing"),
            F.lit(level).alias("level"),
        )

    def parse(self, rendered: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn, or return null if the input is malformed."""
        closing_pattern = _regex_alternation(
            [*(suffix for _, suffix in self.marks.values()), self.other[2]]
        )
        has_begin_marker = rendered.startswith(self.begin)
        content = F.substr(rendered, F.lit(len(self.begin) + 1))
        segments = F.regexp_extract_all(
            content, F.lit(rf"(?s)(?=.).*?(?:{closing_pattern}|\z)"), 0
        )
        return evaluate_once(
            F.transform(segments, lambda segment: self._parse_turn(segment)),
            lambda turns: F.when(has_begin_marker & ~F.exists(turns, F.isnull), turns),
        )

    def _parse_turn(self, segment: Column) -> Column:
        cases = []
        for name, (prefix, suffix) in self.marks.items():
            body_length = F.length(segment) - len(prefix) - len(suffix)
            parts = F.array(
                F.lit(name), F.substring(segment, len(prefix) + 1, body_length)
            )
            cases.append(
                F.when(segment.startswith(prefix) & segment.endswith(suffix), parts)
            )
        other_role_pattern = r"(?s)^{}(.*?){}(.*){}\z".format(
            *map(re.escape, self.other)
        )
        parts = F.array(
            *(F.regexp_extract(segment, other_role_pattern, group) for group in (1, 2))
        )
        cases.append(F.when(segment.rlike(other_role_pattern), parts))

        def build_turn(fields: Column) -> Column:
            has_control = F.exists(
                fields, lambda part: part.rlike(_regex_alternation(self.controls))
            )
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return F.when(
                ~has_control, F.struct(role.alias("role"), text.alias("text"))
            )

        return evaluate_once(F.coalesce(*cases), build_turn)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render one row per conversation: ``conv_id``, ``part``, ``text``, ``loss_spans``, ``n_escaped``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
    row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and
    text. A null role or text is treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Empty input returns no rows. Each loss span holds the zero-based ``start`` and the
    ``length``, in code points, of the text of a turn whose role is in ``trained_roles``.

    The per-turn round trip needs no shuffle, but each output row is built by a single task. Set
    ``turns_per_part`` to split long conversations into one row per ``part``, each covering that many
    turn numbers. The job fails if the template is too ambiguous to round-trip.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    source_turns = turns.select(
        "conv_id", part.alias("part"), "turn", role.alias("role"), text.alias("text")
    )
    rendered = source_turns.select(
        "conv_id",
        "part",
        "turn",
        "role",
        F.xxhash64("role", "text").alias("source"),
        F.inline(F.array(_render_with_minimal_escaping(template))),
    )

    sort_keys = F.asc_nulls_last("turn"), "role", template.unescape(F.col("body"))
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*sort_keys)
    turn_text = F.concat("opening", "body", "closing")
    end = F.sum(F.length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("end") + len(template.begin) - F.length("closing") - F.length("body")
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    loss_span = F.when(F.col("role").isin(*template.trained_roles), span)
    turn_struct = F.struct(
        "end", turn_text.alias("text"), "source", loss_span.alias("span")
    )
    conversations = (
        rendered.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("pieces"),
            F.count_if(F.col("level") > AS_WRITTEN).alias("n_escaped"),
        )
    )

    def validate_round_trip(output: Column) -> Column:
        parsed_hashes = F.transform(
            template.parse(output), lambda t: F.xxhash64(t["role"], t["text"])
        )
        error_message = F.format_string(
            "The template cannot represent conversation %s.", "conv_id"
        )
        return F.when(parsed_hashes == F.col("pieces.source"), output).otherwise(
            F.raise_error(error_message)
        )

    conversation_text = F.concat(F.lit(template.begin), F.array_join("pieces.text", ""))
    return conversations.select(
        "conv_id",
        "part",
        evaluate_once(conversation_text, validate_round_trip).alias("text"),
        F.array_compact("pieces.span").alias("loss_spans"),
        "n_escaped",
    )


def extract_loss_span_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    # UTF-32 uses four bytes per code point, so spans can be sliced without scanning from the start.
    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substring(encoded, 4 * span["start"] + 1, 4 * span["length"])
        # Prepend a space so that the decoder doesn't strip a leading byte order mark.
        padded = F.decode(
            F.concat(F.lit(" ".encode("utf-32-be")), span_bytes), "UTF-32"
        )
        return template.unescape(F.substr(padded, F.lit(2)))

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda s: extract_span(encoded, s)),
    )


def _render_with_minimal_escaping(template: ChatTemplate) -> Column:
    """Render the row's turn at the lowest escape level that round-trips through the parser."""
    expected = F.array(F.struct("role", "text"))

    def keep_if_lossless(turn: Column) -> Column:
        rendered = F.concat(
            F.lit(template.begin), turn["opening"], turn["body"], turn["closing"]
        )
        return F.when(evaluate_once(rendered, template.parse) == expected, turn)

    candidates = [
        template.render_turn(F.col("role"), F.col("text"), level) for level in LEVELS
    ]
    return F.coalesce(
        *(evaluate_once(candidate, keep_if_lossless) for candidate in candidates[:-1]),
        candidates[-1],
    )


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
