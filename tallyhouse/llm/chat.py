"""Normalize chat records of different layouts to canonical turns and render them as training text with a loss mask.

A record's schema fingerprint is a hash of its nested field paths. Each fingerprint is matched against the declared
layouts once, and the selected layout is used to extract roles and text from all records with that fingerprint.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import ship_package
from tallyhouse.llm.words import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_FINGERPRINT_CACHE_SIZE = 100_000
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_UNPAIRED_SURROGATE = re.compile("[\ud800-\udfff]")
_CONTROL_OPENING = re.compile(r"<(?=\\*\|)")


@dataclass(frozen=True)
class TurnSpec:
    """Specifies how to extract turns from a record. Paths use dot notation, with `[]` for all elements of a list.

    Produces one turn per record, or one per object at the `each` path. The text is the concatenation of the values
    at the `text` paths, and the role is `role` or the value at `role_at`. Empty `optional` turns are skipped.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    each: str = ""
    separator: str = "\n\n"
    optional: bool = False

    def required_paths(self) -> set[str]:
        relative_paths = (
            [] if self.optional else filter(None, [self.text[0], self.role_at])
        )
        return {f"{self.each}.{path}".lstrip(".") for path in relative_paths}

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        for item in _get_values_at_path(record, self.each):
            text = self.separator.join(
                filter(
                    None,
                    [
                        part
                        for path in self.text
                        for part in _get_texts_at_path(item, path)
                    ],
                )
            )
            if text or not self.optional:
                yield self.role or "".join(_get_texts_at_path(item, self.role_at)), text


@dataclass(frozen=True)
class Layout:
    """Maps one record format to turns. `roles` maps its role names to the canonical ones."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return set().union(*[spec.required_paths() for spec in self.turns])

    def read(self, record: object) -> list[tuple[str, str]]:
        return [
            (self.roles.get(role, role), text)
            for spec in self.turns
            for role, text in spec.read(record)
        ]


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)

# Layouts of common chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("content", "content[].text"),
                role_at="role",
                each="messages[]",
                separator="",
            ),
        ),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec(("value",), role_at="from", each="conversations[]")),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("parts[].text",), role_at="role", each="contents[]", separator=""
            ),
        ),
        {"model": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "context"), "user"),
            TurnSpec(("response",), "assistant"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM_TURN,
            TurnSpec(("question",), "user"),
            TurnSpec(("answer",), "assistant"),
        ),
    ),
)


def format_chats(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Add `fingerprint`, `layout`, `turns`, `formatted` and `loss_spans` columns for each JSON record.

    Of the layouts whose required paths are all present, the one requiring the most is used, with ties broken by
    declaration order. Extra fields are ignored. Loss spans are the code point ranges of assistant text in
    `formatted`. Null roles and text are treated as empty. Null or invalid JSON yields five nulls, and a record
    with no matching layout gets only a fingerprint. No rows are dropped and no shuffle is required.
    """
    ship_package(records.sparkSession)
    output_types = {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": _TURNS_TYPE,
    }
    output_types |= {"formatted": pa.string(), "loss_spans": _SPANS_TYPE}

    @F.arrow_udf(
        "fingerprint string, layout string, turns array<struct<role string, text string>>, "
        "formatted string, loss_spans array<struct<start bigint, end bigint>>"
    )
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}
        for batch in batches:
            yield pa.array(
                [
                    _convert_record(record.as_py(), layouts, layout_cache)
                    for record in batch
                ],
                pa.struct(output_types),
            )
            if len(layout_cache) > _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()

    converted = convert(column)
    return records.withColumns({name: converted[name] for name in output_types})


def summarize_layouts(chats: DataFrame, column: str = "record") -> DataFrame:
    """Summarize formatted chats by fingerprint: the matched `layout` (if any), a `records` count and an `example`."""
    return chats.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), F.min(column).alias("example")
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into its original turns."""
    blocks = F.split(text_or_empty(formatted), re.escape(TURN_END))

    def parse_turn(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), parse_turn)


def extract_loss_texts(formatted: Column | str, spans: Column | str) -> Column:
    """Extract the original, unescaped text of each loss span."""
    return F.transform(
        spans,
        lambda span: _unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def field_paths(value: object, path: str = "") -> set[str]:
    """Return all field paths in a parsed JSON value, independent of field order and list length."""
    if isinstance(value, dict):
        children = [
            (f"{path}.{name}" if path else name, child) for name, child in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    return set().union(
        [path] if path else [],
        *[field_paths(child, child_path) for child_path, child in children],
    )


def _convert_record(
    record: str | None,
    layouts: Sequence[Layout],
    layout_cache: dict[str, Layout | None],
) -> tuple:
    try:
        parsed = json.loads(record, parse_int=str, parse_float=str)
        paths = field_paths(parsed)
    except (TypeError, ValueError, RecursionError):
        return None, None, None, None, None
    fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:32]
    if fingerprint not in layout_cache:
        candidates = [layout for layout in layouts if layout.required_paths() <= paths]
        layout_cache[fingerprint] = max(
            candidates, key=lambda layout: len(layout.required_paths()), default=None
        )
    layout = layout_cache[fingerprint]
    if layout is None:
        return fingerprint, None, None, None, None
    turns = layout.read(parsed)
    return fingerprint, layout.name, turns, *_render_turns(turns)


def _get_values_at_path(value: object, path: str) -> list:
    matches = [value]
    for segment in re.findall(r"\[\]|[^.\[]+", path):
        if segment == "[]":
            matches = [
                child for item in matches if isinstance(item, list) for child in item
            ]
        else:
            matches = [
                item[segment]
                for item in matches
                if isinstance(item, dict) and segment in item
            ]
    return matches


def _get_texts_at_path(value: object, path: str) -> list[str]:
    return [
        _UNPAIRED_SURROGATE.sub("\ufffd", item)
        for item in _get_values_at_path(value, path)
        if isinstance(item, str)
    ]


def _render_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    r"""Return the formatted text and loss spans, escaping special tokens: `<|` to `<\|`, `<\|` to `<\\|`, etc."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = (
            TURN_START
            + re.sub(r"[%+<\n]", lambda match: f"%{ord(match[0]):02X}", role)
            + "\n"
        )
        body = _CONTROL_OPENING.sub(r"<\\", text)
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts += [header, body, TURN_END]
        offset += len(header) + len(body) + len(TURN_END)
    return "".join(parts), spans


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")
