"""Render canonical chat turns as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotwise.functions.nested import let, to_struct
from slotwise.llm.blocks import BLOCK_SIZE, block_slices
from slotwise.llm.chat_layouts import LAYOUTS, Layout, canonical_turns

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
AUDITS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``role_marker``, role, ``text_marker``, text and ``end_marker``.

    Markers and ``reserved`` tokenizer strings inside a role or text are escaped by inserting a
    backslash after their first character, and literal backslashes are doubled. This prevents text
    from injecting a turn and is fully reversible.
    """

    role_marker: str = "<|role|>"
    text_marker: str = "<|text|>"
    end_marker: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError("A control string needs two characters, and no backslash")
        suffixes = [
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        ]
        overlap = any(
            marker.startswith(suffix) for marker in self.markers for suffix in suffixes
        )
        if overlap or sum(a in b for a in self.markers for b in self.markers) > len(
            self.markers
        ):
            raise ValueError("Markers must not overlap or contain each other")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three strings that delimit a turn."""
        return self.role_marker, self.text_marker, self.end_marker

    def escape(self, text: Column) -> Column:
        """Escape backslashes, markers and reserved tokens in ``text``."""
        pattern = "|".join(map(re.escape, ("\\", *self.markers, *self.reserved)))
        return regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of the ``formatted`` text and its ``loss_spans``.

        Spans cover the text of the trained roles as zero-based, end-exclusive code point offsets.
        """

        def format_turn(turn: Column) -> Column:
            role = self.escape(turn.role)
            head = concat(lit(self.role_marker), role, lit(self.text_marker))
            is_trained = turn.role.isin(*self.trained_roles)
            return to_struct(
                {"head": head, "body": self.escape(turn.text), "is_trained": is_trained}
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["place"] + length(turn["head"])
            end = start + length(turn["body"])
            appended = array_append(
                acc["spans"], to_struct({"start": start, "end": end})
            )
            spans = when(turn["is_trained"], appended).otherwise(acc["spans"])
            return to_struct({"place": end + len(self.end_marker), "spans": spans})

        def render_parts(parts: Column) -> Column:
            texts = transform(
                parts, lambda p: concat(p.head, p.body, lit(self.end_marker))
            )
            initial = to_struct({"place": lit(0), "spans": array().cast(SPANS_SCHEMA)})
            spans = aggregate(parts, initial, accumulate_spans)["spans"]
            return to_struct({"formatted": array_join(texts, ""), "loss_spans": spans})

        return let(transform(turns, format_turn), render_parts)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.text_marker, 1)
            role = substring_index(role, self.role_marker, -1)
            text = substring_index(segment, self.text_marker, -1)
            return to_struct({"role": self.unescape(role), "text": self.unescape(text)})

        segments = split(formatted, re.escape(self.end_marker))
        return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = transform(
            loss_spans, lambda s: formatted.substr(s.start + 1, s.end - s.start)
        )
        return self.unescape(array_join(texts, ""))


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Replace a JSON ``column`` with ``fingerprint``, ``layout``, ``formatted`` and ``loss_spans``.

    Preserves every row and requires no shuffle. Records that are null, malformed or in an unknown
    layout get null text. Other columns are preserved unless they share an output column's name.
    """
    output_cols = ("fingerprint", "layout", "formatted", "loss_spans")
    chat = col(column)
    converted = records.withColumn(column, canonical_turns(column, layouts))
    rendered = converted.withColumn(
        column, chat.withField("text", template.render(chat["turns"]))
    )
    values = (chat.fingerprint, chat.layout, chat.text.formatted, chat.text.loss_spans)
    result = rendered.withColumns(dict(zip(output_cols, values)))
    return result if column in output_cols else result.drop(column)


def _audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    blocks = (
        b[block] for b in batches for block in block_slices(b["transcript"], BLOCK_SIZE)
    )
    parts = (part for block in blocks for part in block.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash, loss_hash = sha256(), sha256()
        for part in conv_parts:
            turns_hash.update(part["transcript"])
            loss_hash.update(part["trained"])
            totals = {name: total + part[name] for name, total in totals.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **digests}


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted chats and checksum the transcript and trained text of each ``conv_id``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of the loss spans. Only conversations with multiple
    ``parts`` are shuffled; they are hashed incrementally in ``part`` order. Rows without text do
    not affect the counts or hashes.
    """
    formatted = coalesce("formatted", lit(""))
    trained = coalesce(template.trained_text(formatted, col("loss_spans")), lit(""))
    parsed = chats.withColumns({"turns": template.parse(formatted), "trained": trained})
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    parts = parsed.select(
        "conv_id",
        "part",
        "parts",
        size("turns").alias("n_turns"),
        length("trained").alias("loss_chars"),
        length(formatted).alias("formatted_chars"),
        array_join(lines, "").cast("binary").alias("transcript"),
        col("trained").cast("binary"),
    )
    schema = StructType().add("conv_id", chats.schema["conv_id"].dataType)
    schema = StructType([*schema, *StructType.fromDDL(AUDIT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _audit_rows(batches)
        while batch_rows := list(islice(rows, AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    multipart = parts.where(col("parts") > 1).repartition("conv_id")
    sorted_parts = multipart.sortWithinPartitions("conv_id", "part")
    return (
        parts.where(col("parts") == 1)
        .union(sorted_parts)
        .mapInArrow(audit_partition, schema)
    )
