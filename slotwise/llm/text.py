"""Text normalization, word tokenization and document keys shared by all corpus operators.

A word is a maximal run of characters other than ASCII whitespace. Null text is treated as empty,
and invalid UTF-8 bytes are replaced with U+FFFD.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    named_struct,
    regexp_replace,
    struct,
    trim,
)

from slotwise.llm.blocks import apply_in_blocks, lengths_to_offsets

WHITE_SPACE = " \t\n\v\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"


def to_valid_utf8(text: Column | str) -> Column:
    """Return the text as valid UTF-8, or an empty string if it is null."""
    return make_valid_utf8(coalesce(text, lit("")))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"{SPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"))


def document_key(doc_id: Column | str, content_hash: Column | str) -> Column:
    """Build a join key that uses a content hash to distinguish rows with duplicate or null ids."""
    return named_struct(lit("doc_id"), doc_id, lit("content_hash"), content_hash)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offset of each text within it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each word starts."""
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    follows_boundary = np.concatenate(([True], is_space))
    follows_boundary[offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    return pa.array(np.diff(np.searchsorted(word_starts(data, offsets), offsets)))


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text."""
    return apply_in_blocks(_count_words, "long", to_valid_utf8(text))


class Words(NamedTuple):
    """A tokenized block of texts, stored as a flat array of words with per-text offsets."""

    flat: pa.Array
    offsets: np.ndarray

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield each word range as space-separated UTF-8 bytes. Ranges must be non-empty."""
        space = pa.scalar(" ", self.flat.type)
        empty = pa.scalar("", self.flat.type)
        data, byte_offsets = utf8_bytes(
            pc.binary_join_element_wise(self.flat, space, empty)
        )
        joined = data.tobytes()
        bounds = zip(byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
        return (joined[start:end] for start, end in bounds)


def split_words(texts: pa.Array) -> Words:
    """Split a block of texts into words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return Words(
        words.flatten(), lengths_to_offsets(pc.list_value_length(words).fill_null(0))
    )
