"""Test exact deduplication against a pure-Python reference, with and without hot keys."""

import random
from hashlib import sha256

import pytest

from slotwise.llm import exact_dedup
from slotwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.by_hand import group_by
from tests.llm.corpus import (
    collect_document_rows,
    create_documents_df,
    make_edge_case_rows,
    words_of,
)
from tests.support import assert_rows_equal, get_physical_plan

parametrize_hot_key_share = pytest.mark.parametrize(
    "share",
    [1e-4, 0.1, 1.0],
    ids=["all groups frequent", "one frequent", "none frequent"],
)


def make_skewed_rows():
    rng = random.Random(2)
    hot_key_rows = [
        (100 + i, "the same" + " " * rng.randint(0, 3), "en", "web") for i in range(200)
    ]
    other_rows = [(400 + i, f"text {i % 250}", "en", "web") for i in range(300)]
    return [*make_edge_case_rows(), *hot_key_rows, *hot_key_rows[:50], *other_rows]


def reference_ranked_groups(rows):
    for normalized_text, group in group_by(
        rows, lambda row: "".join(words_of(row[1]))
    ).items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        yield sha256(normalized_text.encode()).hexdigest(), group


@parametrize_hot_key_share
def test_canonical_document_has_longest_text_then_lowest_id(spark, share):
    expected = [
        (row[0], group[0][0], len(group), rank == 0, digest)
        for digest, group in reference_ranked_groups(make_skewed_rows())
        for rank, row in enumerate(group)
    ]
    assert_rows_equal(
        exact_duplicate_groups(create_documents_df(spark, make_skewed_rows()), share),
        expected,
    )


@parametrize_hot_key_share
def test_keeps_one_row_per_duplicate_group(spark, share):
    docs = create_documents_df(spark, make_skewed_rows())
    expected = sorted(
        (group[0] for _, group in reference_ranked_groups(make_skewed_rows())), key=repr
    )
    assert collect_document_rows(drop_exact_duplicates(docs, share), docs) == expected


def test_detects_hot_key_without_false_positives(spark):
    digests = exact_dedup._compute_digests(
        create_documents_df(spark, make_skewed_rows())
    )
    assert_rows_equal(
        exact_dedup._hot_key_winners(digests, 0.1).select("group_size"), [(250,)]
    )


@pytest.mark.parametrize("operator", [exact_duplicate_groups, drop_exact_duplicates])
def test_uses_no_python_udfs_and_handles_empty_input(spark, operator):
    plan = get_physical_plan(operator(create_documents_df(spark, [(1, "a")])))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
    assert operator(create_documents_df(spark, [])).isEmpty()
