"""Normalization of chat records in different layouts to canonical turns, by schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It ignores
values, key order and list lengths, so its cardinality is low. The best-matching declared layout is
resolved for the first record with each fingerprint and cached for subsequent records.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    isnull,
    left,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from slotwise.llm.blocks import apply_in_blocks
from slotwise.llm.text import to_valid_utf8
from slotwise.operators.ordering import with_rank
from slotwise.operators.skew import apply_by_group_size
from slotwise.sources.workspace import stage

TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
CONVERTED = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS}
)
TURNS_PER_PART = 256


def _values_at(node: object, path: str) -> list:
    """Return the non-null values at a field path. ``[]`` matches every element of a list."""
    matches = [node]
    for key in filter(None, path.replace("[]", ".[]").split(".")):
        if key == "[]":
            matches = [
                entry for value in matches if isinstance(value, list) for entry in value
            ]
        elif key.isdigit():
            matches = [
                v[int(key)]
                for v in matches
                if isinstance(v, list) and len(v) > int(key)
            ]
        else:
            matches = [value.get(key) for value in matches if isinstance(value, dict)]
    return [value for value in matches if value is not None]


def _text_at(node: object, paths: Sequence[str]) -> str:
    """Concatenate the non-empty scalar values at ``paths``, separated by blank lines."""
    values = (value for path in paths for value in _values_at(node, path))
    scalars = (value for value in values if not isinstance(value, dict | list))
    texts = (
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()


@dataclass(frozen=True)
class TurnRule:
    """Extracts one turn from the ``text`` paths, with a fixed ``role`` or the one at ``role_at``.

    An ``optional`` turn is skipped if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    def turns(self, node: object) -> Iterator[dict[str, str]]:
        """Yield the turn extracted from a record or list element, if any."""
        role = self.role if self.role_at is None else _text_at(node, [self.role_at])
        if (text := _text_at(node, self.text)) or not self.optional:
            yield {"role": self.role_names.get(role, role), "text": text}


@dataclass(frozen=True)
class ForEachRule:
    """Applies ``rules`` to each element at the ``entries`` path."""

    entries: str
    rules: tuple[TurnRule, ...]

    def turns(self, node: object) -> Iterator[dict[str, str]]:
        """Yield the turns extracted from each element, in order."""
        for entry in _values_at(node, self.entries):
            for rule in self.rules:
                yield from rule.turns(entry)


@dataclass(frozen=True)
class Layout:
    """Extraction rules for records that contain all the field paths in ``requires``."""

    name: str
    requires: tuple[str, ...]
    rules: tuple[TurnRule | ForEachRule, ...]


# Aliases for the user and assistant roles in public chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
SYSTEM_RULE = TurnRule(("system", "system_prompt"), "system", optional=True)
HISTORY_RULE = ForEachRule(
    "history[]", (TurnRule(("0",), "user"), TurnRule(("1",), "assistant"))
)


def _prompt_response_layout(
    prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    rules = (
        SYSTEM_RULE,
        HISTORY_RULE,
        TurnRule(prompt_paths, "user"),
        TurnRule((response_path,), "assistant"),
    )
    return Layout(
        f"{prompt_paths[0]}_{response_path}", (prompt_paths[0], response_path), rules
    )


def _message_list_layout(
    name: str, role_path: str, text_paths: tuple[str, ...], aliases: Mapping[str, str]
) -> Layout:
    rule = ForEachRule(
        f"{name}[]", (TurnRule(text_paths, role_at=role_path, role_names=aliases),)
    )
    required_paths = (f"{name}[].{role_path}", f"{name}[].{text_paths[0]}")
    return Layout(name, (f"{name}[]", *required_paths), (SYSTEM_RULE, rule))


LAYOUTS = (
    _message_list_layout(
        "messages", "role", ("content", "content[]", "content[].text"), {}
    ),
    _message_list_layout("conversations", "from", ("value",), ROLE_ALIASES),
    _message_list_layout("contents", "role", ("parts[].text",), ROLE_ALIASES),
    _message_list_layout("turns", "role", ("text",), {}),
    _prompt_response_layout(("instruction", "input"), "output"),
    _prompt_response_layout(("instruction", "context"), "response"),
    _prompt_response_layout(("prompt",), "completion"),
    _prompt_response_layout(("prompt",), "response"),
    _prompt_response_layout(("question",), "answer"),
)


def field_paths(record: object) -> set[str]:
    """Return the paths of all fields and lists in a record, including those with null values."""
    paths, stack = set(), [("", record)]
    while stack:
        path, node = stack.pop()
        paths.add(path)
        if isinstance(node, dict):
            stack.extend(
                (f"{path}.{key}" if path else key, value) for key, value in node.items()
            )
        elif isinstance(node, list):
            stack.extend((f"{path}[]", entry) for entry in node)
    return paths - {""}


def _convert(
    records: pa.Array, layouts: Sequence[Layout], pinned: Mapping[str, Layout]
) -> pa.Array:
    layout_cache: dict[str, Layout | None] = dict(pinned)

    def convert_record(line: str) -> dict:
        try:
            record = json.loads(line)
        except (ValueError, RecursionError):
            return {}
        paths = field_paths(record)
        fingerprint = sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:16]
        if fingerprint not in layout_cache:
            matches = (
                layout for layout in layouts if paths.issuperset(layout.requires)
            )
            layout_cache[fingerprint] = max(
                matches, key=lambda x: len(x.requires), default=None
            )
        if (layout := layout_cache[fingerprint]) is None:
            return {"fingerprint": fingerprint}
        turns = [turn for rule in layout.rules for turn in rule.turns(record)]
        return {"fingerprint": fingerprint, "layout": layout.name, "turns": turns}

    return pa.array([convert_record(line) for line in records.to_pylist()], CONVERTED)


def canonical_turns(
    record: Column | str,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> Column:
    """Parse a JSON record into a struct of ``fingerprint``, ``layout`` name and ``turns``.

    The first matching layout with the most required paths is used, unless ``pinned`` overrides it
    for that fingerprint. A missing role or text becomes an empty string. Unmatched records have
    only a fingerprint, which can be used to count them and pin a layout. All three fields are null
    for null input or invalid JSON.
    """
    convert = partial(_convert, layouts=layouts, pinned=pinned or {})
    return apply_in_blocks(
        convert, from_arrow_type(CONVERTED).simpleString(), to_valid_utf8(record)
    )


def collect_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Collect one row per ``conv_id`` and ``turn`` into ordered ``turns`` per conversation.

    To bound row size, conversations with more than ``turns_per_part`` rows are ranked across
    multiple tasks and split into chunks of that size. ``part`` is the chunk index and ``parts`` is
    the chunk count.

    Null turn numbers sort last. Rows with duplicate turn numbers are all kept, ordered by role and
    then full text. A null role or text becomes an empty string, and null IDs form their own
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    message = struct(
        to_valid_utf8("role").alias("role"), to_valid_utf8("text").alias("text")
    )
    sort_keys = [isnull("turn"), "turn", "said"]
    sort_prefix = [isnull("turn"), "turn", "said.role", left("said.text", lit(64))]

    def split_into_parts(large_df: DataFrame) -> DataFrame:
        ranked_df = with_rank(
            stage(large_df), ["conv_id"], sort_keys, slice_by=sort_prefix
        )
        part_index = floor((col("rank") - 1) / turns_per_part)
        num_parts = ceil(col("group_size") / turns_per_part)
        return ranked_df.select(
            *large_df.columns, part_index.alias("part"), num_parts.alias("parts")
        )

    chunked_df = apply_by_group_size(
        df.select("conv_id", "turn", message.alias("said")),
        ["conv_id"],
        lambda small_df: small_df.selectExpr("*", "0L AS part", "1L AS parts"),
        split_into_parts,
        turns_per_part,
        exact=True,
    )
    sorted_turns = sort_array(collect_list(struct(*sort_keys)))
    return chunked_df.groupBy("conv_id", "part", "parts").agg(
        sorted_turns["said"].alias("turns")
    )
