"""Render conversations as training text with a loss mask, in a format that can be parsed back losslessly."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.llm.expressions import extract_spans, let, prefix_scan, span
from episift.llm.reply_trees import find_best_paths

_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    If a role or text contains one of these delimiters or a ``reserved`` string, that string's first character
    is escaped as a numeric character reference: ``</s>`` becomes ``&#60;/s>``. This prevents turn injection.
    The loss mask covers only the text of ``trained_role`` turns.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        remaining_chars = "".join(control[1:] for control in controls)
        has_prefix_conflict = sum(
            control.startswith(other) for control in controls for other in controls
        ) > len(controls)
        if has_prefix_conflict or any(
            first_char in f"{remaining_chars}0123456789;" for first_char in first_chars
        ):
            raise ValueError(
                "Control strings must differ, and open with a mark that is used for nothing else in them"
            )

    def render(self, turns: Column) -> Column:
        """Render an array of (``role``, ``text``) turns as a struct of ``formatted`` text and its ``loss_spans``."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start),
                self._escaped(turn["role"]),
                F.lit(self.role_end),
            )
            is_trained = turn["role"] == self.trained_role
            return F.struct(
                header.alias("head"),
                self._escaped(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def build_loss_spans(parts: Column, end_offsets: Column) -> Column:
            def get_body_span(part: Column, end_offset: Column) -> Column:
                body_end = end_offset - len(self.turn_end)
                return F.when(
                    part["trained"], span(body_end - F.length(part["body"]), body_end)
                )

            return F.filter(
                F.zip_with(parts, end_offsets, get_body_span),
                lambda body_span: body_span.isNotNull(),
            )

        def concat_turns(parts: Column) -> Column:
            turn_texts = F.transform(
                parts,
                lambda part: F.concat(part["head"], part["body"], F.lit(self.turn_end)),
            )
            loss_spans = build_loss_spans(
                parts, prefix_scan(F.transform(turn_texts, lambda turn: F.length(turn)))
            )
            return F.struct(
                F.array_join(turn_texts, "").alias("formatted"),
                loss_spans.alias("loss_spans"),
            )

        return let(F.transform(turns, render_turn), concat_turns)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self._unescaped(role).alias("role"),
                self._unescaped(parts[1]).alias("text"),
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(
            turns, lambda turn: let(F.split(turn, re.escape(self.role_end)), parse_turn)
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated."""
        return F.array_join(
            F.transform(
                extract_spans(formatted, loss_spans), lambda text: self._unescaped(text)
            ),
            "",
        )

    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _escaped(self, text: Column) -> Column:
        for control in self._controls():
            text = F.replace(
                text, F.lit(control), F.lit(f"{_ESCAPE}{ord(control[0])};{control[1:]}")
            )
        return text

    def _unescaped(self, text: Column) -> Column:
        for first_char in reversed(
            dict.fromkeys(control[0] for control in self._controls())
        ):
            text = F.replace(
                text, F.lit(f"{_ESCAPE}{ord(first_char)};"), F.lit(first_char)
            )
        return text


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), num_paths: int = 1
) -> DataFrame:
    """Render the best ``num_paths`` paths of each reply tree as ``formatted`` text with ``loss_spans``.

    Spans are end-exclusive code point offsets. See :func:`.reply_trees.find_best_paths` for the input
    schema, the other output columns and the handling of nulls, ties and duplicate rows.
    """
    return format_paths(find_best_paths(messages, num_paths), template)


def format_paths(
    paths: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace the ``turns`` column of paths from :mod:`.reply_trees` with ``formatted`` and ``loss_spans``."""
    return (
        paths.withColumn("turns", template.render(F.col("turns")))
        .select("*", "turns.*")
        .drop("turns")
    )
