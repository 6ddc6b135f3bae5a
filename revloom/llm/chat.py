"""Render conversations with a chat template and validate that they round-trip.

A turn containing the template's special tokens could terminate early or inject a turn from another
role. To prevent this, every turn is rendered, parsed and compared with the original. On a mismatch,
progressively stricter escaping is applied until they match. All other turns are left unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from revloom.functions.expressions import floor_div, or_empty
from revloom.skew.windows import SlicedWindow, row_number

_ESCAPE_CHARACTERS = set("&#0123456789;")

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
_AUDIT_SCHEMA = pa.schema({"conv_id": pa.int64(), **_AUDIT_FIELDS})


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text is not a sequence of well-formed turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(start role newline text end newline)*``.

    A rendered role or text must not contain ``start``, ``end`` or any ``reserved`` token.
    Conflicting characters are escaped as ``&#N;``, where N is the code point. Only escapes for
    characters that can conflict are decoded when parsing.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        control_chars = set("".join(self._controls))
        if not all(self._controls) or control_chars & {"\n", *_ESCAPE_CHARACTERS}:
            raise ValueError(
                "a control string is not empty and has no digit, newline, &, # or ;"
            )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered ``turns`` and the loss spans covering the text of trained roles."""
        segments, loss_spans, offset = [], [], 0
        for turn in turns:
            escaped = self._settled(turn)
            segments.append(self._framed(escaped))
            if turn.role in self.trained_roles:
                start = offset + len(self.start) + len(escaped.role) + 1
                loss_spans.append((start, start + len(escaped.text)))
            offset += len(segments[-1])
        rendered = "".join(segments)
        if not self._reads_as(rendered, turns):
            raise GrammarError(
                "turns that read back one by one do not read back together"
            )
        return rendered, loss_spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        turns, position = [], 0
        while position < len(rendered):
            if not rendered.startswith(self.start, position):
                raise GrammarError(
                    f"expected the start of a turn at character {position}"
                )
            position += len(self.start)
            match = self._control.search(rendered, position)
            if match is None or not rendered.startswith(f"{self.end}\n", match.start()):
                raise GrammarError(f"the turn at character {position} is not closed")
            role, newline, text = rendered[position : match.start()].partition("\n")
            if not newline:
                raise GrammarError(f"the turn at character {position} has no role line")
            turns.append(Turn(self.unescape(role), self.unescape(text)))
            position = match.start() + len(self.end) + 1
        return turns

    def unescape(self, escaped: str) -> str:
        """Decode the escape sequences in a rendered role or text."""
        return self._escape_sequence.sub(lambda match: chr(int(match[1])), escaped)

    def _settled(self, turn: Turn) -> Turn:
        """Return the turn at the lowest escaping level that round-trips."""
        for pattern in self._escalation:
            role, text = (
                pattern.sub(lambda match: f"&#{ord(match[0])};", value)
                for value in turn
            )
            escaped = Turn(role.replace("\n", "&#10;"), text)
            if self._reads_as(self._framed(escaped), [turn]):
                return escaped
        raise GrammarError("this template's own markers conflict with each other")

    def _reads_as(self, rendered: str, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(rendered) == list(turns)
        except GrammarError:
            return False

    def _framed(self, escaped: Turn) -> str:
        return f"{self.start}{escaped.role}\n{escaped.text}{self.end}\n"

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @property
    def _escapable(self) -> list[str]:
        return sorted({"&", *(token[0] for token in self._controls)})

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _escape_sequence(self) -> re.Pattern:
        code_points = "|".join(str(ord(char)) for char in ["\n", *self._escapable])
        return re.compile(f"&#({code_points});")

    @cached_property
    def _escalation(self) -> list[re.Pattern]:
        """Patterns to escape, from least to most strict.

        The levels match nothing, special tokens, special tokens plus literal escape sequences, and
        every escapable character.
        """
        token_regex = self._control.pattern
        escape_regex = self._escape_sequence.pattern
        escapable_regex = "|".join(map(re.escape, self._escapable))
        levels = [
            r"\A(?!)",
            f"(?={token_regex}).",
            f"(?={token_regex}|{escape_regex}).",
            escapable_regex,
        ]
        return [re.compile(regex) for regex in levels]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 500,
) -> DataFrame:
    """Render conversations into rows of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Conversations longer than ``turns_per_part`` turns are split into parts, numbered from 0, that
    concatenate to the full text. Loss spans are measured in code points and cover exactly the text
    of trained roles.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows
    are ordered by turn, nulls first, with ties broken by role and text. A null role or text is
    treated as empty. Duplicate rows become repeated turns, and rows with a null id form a single
    conversation. Turns are never truncated, and empty input produces empty output.
    """
    normalized_df = turns_df.select(
        "conv_id", "turn", *(or_empty(name).alias(name) for name in Turn._fields)
    )

    def split_into_parts(df: DataFrame, window: SlicedWindow) -> DataFrame:
        numbered_df = window.with_columns(df, place=row_number())
        part = floor_div(col("place") - 1, turns_per_part).alias("part")
        sorted_turns = sort_array(collect_list(struct("place", "role", "text")))
        return numbered_df.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))

    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render(parts: pa.Array) -> pa.Array:
        turn_lists = (
            [Turn(turn["role"], turn["text"]) for turn in part.as_py()]
            for part in parts
        )
        return pa.array(list(map(template.render, turn_lists)), _RENDERED_TYPE)

    parts_df = SlicedWindow(normalized_df, ["conv_id"], ["turn", "role", "text"]).apply(
        normalized_df, split_into_parts
    )
    rendered_df = parts_df.select("conv_id", "part", render("turns").alias("rendered"))
    return rendered_df.select("conv_id", "part", "rendered.*")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums per conversation using only the formatted output.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans. Partial checksums cannot be
    merged, so a single task streams all parts of a conversation, one batch at a time.
    """
    parts_df = formatted_df.select(
        col("conv_id").cast("bigint"), "part", "text", "loss_spans"
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        partial(_audit_batches, template=template), from_arrow_schema(_AUDIT_SCHEMA)
    )


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    audits = (
        {"conv_id": conv_id, **_audit_conversation(conv_parts, template)}
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    for audit_batch in batched(audits, 10_000):
        yield pa.RecordBatch.from_pylist(audit_batch, _AUDIT_SCHEMA)


def _audit_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    metrics = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_AUDIT_FIELDS, metrics, strict=True))
