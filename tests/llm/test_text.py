"""Tests for word splitting, block slicing and invalid UTF-8 handling."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from slotwise.llm.blocks import block_slices
from slotwise.llm.text import (
    normalize_whitespace,
    split_words,
    to_valid_utf8,
    word_count,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, words_of
from tests.support import assert_rows_equal


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.text(" \t\n\v\f\r\x00\x1c\x85\xa0aé😀"), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    actual = [
        words.flat[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [words_of(text) for text in texts]


def test_blocks_cover_all_rows_without_splitting_them():
    texts = pa.array(["ab", "", "c", "d" * 50, None, "e"])
    blocks = [texts[block].to_pylist() for block in block_slices(texts, 4)]
    assert blocks == [["ab", "", "c", "d" * 50], [None, "e"]]
    assert not list(block_slices(texts[:0], 4))


def test_word_count_and_whitespace_normalization_handle_edge_cases(spark):
    result = create_documents_df(spark, make_edge_case_rows()).select(
        word_count("text"), normalize_whitespace(to_valid_utf8("text"))
    )
    expected = (words_of(text) for _, text, _, _ in make_edge_case_rows())
    assert_rows_equal(result, [(len(words), " ".join(words)) for words in expected])


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    invalid_utf8 = lit(b"a\xff b").cast("string")
    assert_rows_equal(
        spark.range(1).select(to_valid_utf8(invalid_utf8), word_count(invalid_utf8)),
        [("a� b", 2)],
    )
