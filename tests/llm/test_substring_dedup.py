"""Tests for recompression anchors and substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm.recompression import ANCHOR_WORDS, LENGTH_SHIFT, window_anchors
from slotwise.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, records

RANDOM_HASHES = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)


def reference_substring_dedup(rows, width):
    def sliding_windows(text):
        words = words_of(text)
        return enumerate(
            " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    first_doc_id = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, window in sliding_windows(text):
            first_doc_id.setdefault(window, doc_id)
    for doc_id, text, *_ in rows:
        starts = [
            i
            for i, w in sliding_windows(text)
            if doc_id is not None and first_doc_id[w] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        ]
        yield doc_id, remaining_words, len(remaining_words) + len(removed_indices), len(
            removed_indices
        ), sorted(removed_indices)


def assert_matches_brute_force(spark, rows, width):
    actual = [
        (
            row["doc_id"],
            words_of(row["text"]),
            row["n_words"],
            row["n_removed"],
            [i for span in row["removed"] for i in range(span["start"], span["end"])],
        )
        for row in records(
            remove_repeated_passages(create_documents_df(spark, rows), width)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, width), key=repr
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(*[st.lists(st.integers(0, 2), min_size=size, max_size=60) for size in (1, 0, 0)])
def test_anchor_is_independent_of_surrounding_context(window, prefix, suffix):
    standalone = window_anchors(RANDOM_HASHES[window], np.array([0]), len(window))
    in_context = window_anchors(
        RANDOM_HASHES[prefix + window + suffix], np.array([len(prefix)]), len(window)
    )
    assert standalone == in_context


def test_most_anchors_are_full_length_and_shared_by_adjacent_windows():
    anchors = window_anchors(RANDOM_HASHES, np.arange(len(RANDOM_HASHES) - 49), 50)
    assert np.mean(anchors >> LENGTH_SHIFT == ANCHOR_WORDS) > 0.9
    assert np.count_nonzero(np.diff(anchors)) < len(anchors) / 18


def test_dedup_handles_edge_cases_and_injected_duplicates(spark):
    rng = random.Random(5)
    passage = words_of(generate_text(rng, 90))
    excerpts = (" ".join(passage[n % 7 :][: 47 + n % 9]) for n in range(150))
    injected_rows = [
        (100 + n, f"{generate_text(rng, n % 40)} {excerpt} {generate_text(rng, n)}")
        for n, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(spark, make_edge_case_rows() + injected_rows, 50)


@pytest.mark.parametrize(
    ("width", "letters"), [(1, "abcdefghijklmnop"), (12, "ab"), (50, "a" * 30 + "b")]
)
def test_dedup_handles_periodic_text_and_random_repeats(spark, width, letters):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(letters, k=rng.randint(0, 3 * width))) for _ in range(150)
    ]
    periodic = ["a b " * 60, "b a " * 40, "a b c " * 30 + "a b " * 30]
    rows = [(rng.randrange(100), text) for text in texts + periodic]
    assert_matches_brute_force(spark, rows, width)


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y\nz "), (3, "q a b c")]
    deduped_df = remove_repeated_passages(create_documents_df(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, [(1, "a b c"), (2, " x\n\ny\nz "), (3, "q ")])


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
