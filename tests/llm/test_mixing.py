"""Test apportionment against a sequential reference, and the source mixing built on it."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slotwise.llm import apportionment, jobs
from slotwise.llm.apportionment import capped_shares, sainte_lague, allocate_seats
from slotwise.llm.jobs import TRAINING_MIX
from slotwise.llm.mixing import Mix, mix_sources, plan_mix
from slotwise.sources.tables import create_local_df
from tests.by_hand import group_by
from tests.llm.corpus import (
    collect_document_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import get_physical_plan, records, read_rows


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(source_sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        shares = {
            s: remaining_budget * weight / uncapped_weight
            for s, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(words_of(text))
    targets = reference_targets(source_sizes)
    assert len(plan) == len(rows)
    for source, source_rows in group_by(plan, lambda row: row["source"]).items():
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], rel=0.01, abs=1
        )
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in source_rows)


def make_skewed_source_rows():
    rng = random.Random(9)
    sources = ["hot"] * 10 + ["a", "B", "c", "é", None]
    return [
        (n, generate_text(rng, rng.randint(0, 150)), "en", rng.choice(sources))
        for n in range(2500)
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=6),
    st.integers(0, 80),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(parties, seats):
    votes = [party[0] for party in parties]
    limits = [party[1] for party in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            p for p in range(len(allocated)) if votes[p] and allocated[p] < limits[p]
        ]:
            allocated[
                max(eligible, key=lambda p: Fraction(votes[p], 2 * allocated[p] + 1))
            ] += 1
    assert sainte_lague(votes, seats, limits) == allocated


@pytest.mark.parametrize("seats", [0, 37, 900, 10**6])
def test_distributed_allocation_matches_local_allocation(spark, monkeypatch, seats):
    rng = random.Random(seats)
    votes = [700, *(rng.randint(0, 9) for _ in range(199))]
    limits = [10**4, *(rng.randint(0, 6) for _ in range(199))]
    parties = create_local_df(
        spark, zip(range(200), votes, limits), "party int, votes int, most int"
    )
    monkeypatch.setattr(apportionment, "CLAIMS_PER_ROW", 5)
    allocations = allocate_seats(parties, col("votes"), col("most"), seats).orderBy(
        "party"
    )
    assert [row["seats"] for row in records(allocations)] == sainte_lague(
        votes, seats, limits
    )


def test_apportionment_matches_known_values():
    assert sainte_lague([53_000, 24_000, 23_000], 7, [7] * 3) == [3, 2, 2]
    assert sainte_lague([3, 1], 4 * 10**15, [10**18] * 2) == [3 * 10**15, 10**15]
    assert capped_shares([3, 1, 2, 0], 120, [30, 100, 50, 9]) == [30, 40, 50, 0]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None, None, "a")], []],
    ids=["odd", "blank", "none"],
)
def test_plan_meets_targets_on_edge_cases(spark, rows):
    assert_meets_targets(
        records(plan_mix(create_documents_df(spark, rows), TRAINING_MIX)), rows
    )


def test_job_meets_targets_on_sample_data(spark, sample_tables):
    rows = [tuple(row.values())[:4] for row in read_rows(sample_tables, "documents")]
    assert_meets_targets(records(jobs.source_mix(spark, sample_tables)), rows)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = create_documents_df(spark, make_skewed_source_rows())
    reseeded_mix = replace(TRAINING_MIX, seed=1)
    cases = (
        (docs, TRAINING_MIX),
        (docs.repartition(7), TRAINING_MIX),
        (docs, reseeded_mix),
    )
    baseline, repartitioned, reseeded = (
        records(plan_mix(*case).orderBy("doc_id")) for case in cases
    )
    assert baseline == repartitioned != reseeded
    assert_meets_targets(baseline, make_skewed_source_rows())
    assert 0 < sum(bool(row["excerpts"]) for row in baseline) <= 2 * 12


def test_mixed_corpus_word_counts_match_plan(spark):
    rows = make_edge_case_rows() + make_skewed_source_rows()[20:400]
    docs = create_documents_df(spark, rows)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in records(plan_mix(docs, TRAINING_MIX)):
        planned_counts[row["doc_id"], row["source"]] += row["taken"]
    for doc_id, text, _, source in collect_document_rows(
        mix_sources(docs, TRAINING_MIX), docs
    ):
        assert any(text in (row[1] or "") for row in rows if row[0] == doc_id)
        actual_counts[doc_id, source] += len(words_of(text))
    assert actual_counts == +planned_counts


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, "one two three four", None, "abc"[n % 3]) for n in range(30)]
    plan = plan_mix(
        create_documents_df(spark, rows), Mix({"a": 3, "b": 1}, budget=1, max_epochs=5)
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 90,
        "b": 30,
        "c": 0,
    }


def test_plan_meets_targets_with_high_source_cardinality(spark):
    sources = (f"site {i}" if i % 3 else "hot" for i in range(165_000))
    rows = [
        (n, "word " * (1 + n % 7), None, source) for n, source in enumerate(sources)
    ]
    assert_meets_targets(
        records(plan_mix(create_documents_df(spark, rows), TRAINING_MIX)), rows
    )


def test_shuffles_documents_once_with_broadcast_disabled(spark):
    mixed = mix_sources(
        create_documents_df(spark, make_skewed_source_rows()), TRAINING_MIX
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_physical_plan(mixed)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Expect one shuffle for the documents and one for the quotas.
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mix([1, -1])
