"""Document-level word, line, character and repetition counts."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from slotwise.llm.blocks import (
    apply_in_blocks,
    count_per_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
)
from slotwise.llm.text import Words, split_words, utf8_bytes, to_valid_utf8

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left << 32 | right))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    word_codes = _factorize_pairs(text_ids, _factorize(words.flat))
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WINDOW <= words.offsets[1:][text_ids]
    )
    prefixes = word_codes[starts]
    # An n-gram can only repeat if its prefix does, so most candidates are pruned early.
    for step in range(1, REPEAT_WINDOW):
        is_repeated = np.bincount(prefixes)[prefixes] > 1
        starts = starts[is_repeated]
        prefixes = _factorize_pairs(prefixes[is_repeated], word_codes[starts + step])
    starts = starts[np.bincount(prefixes)[prefixes] > 1]

    is_covered = np.zeros(len(text_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return count_per_segment(is_covered, words.offsets)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(lines_per_text))
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    distinct_keys = np.unique(
        (offsets_to_segment_ids(offsets) << 32 | _factorize(lines))[has_word]
    )
    counts = count_per_segment(has_word, offsets)
    return counts, counts - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)

    def count_characters(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return count_per_segment(
            np.frombuffer(data.tobytes().translate(lookup_table), bool), offsets
        )

    words = split_words(texts)
    line_counts, duplicate_line_counts = _line_counts(texts)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=np.diff(
            lengths_to_offsets(pc.utf8_length(words.flat))[words.offsets]
        ),
        n_symbols=count_characters(SYMBOLS),
        n_dup_lines=duplicate_line_counts,
        n_repeat_words=_count_repeated_words(words),
        n_lines=line_counts,
        n_capitals=count_characters(ascii_uppercase),
        n_digits=count_characters(digits),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct with the ``COUNTS`` fields, which are all zero for null or blank text.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines
    are ignored; ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by a trigram that occurs at least twice in the text. Only ASCII
    uppercase letters and digits count towards ``n_capitals`` and ``n_digits``.
    """
    return apply_in_blocks(
        _compute_statistics,
        ", ".join(f"{name} long" for name in COUNTS),
        to_valid_utf8(text),
    )
