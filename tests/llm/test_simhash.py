"""Test SimHash fingerprints, edges and connected components against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from slotwise.llm import jobs, simhash
from slotwise.llm.components import EDGE_SCHEMA, connected_components
from slotwise.llm.simhash import SimHashRules
from slotwise.sources.tables import create_local_df
from tests.by_hand import group_by
from tests.llm.corpus import (
    collect_document_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, read_rows


def reference_fingerprint(text, width=3):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    bits_by_position = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits))) for bits in bits_by_position
        ),
        2,
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_by_hamming_distance(fingerprints, max_distance=3):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    neighbor_indices = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return reference_connected_components(
        values.tolist(), values[neighbor_indices].tolist()
    )


def reference_document_clusters(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_by_fingerprint = group_by_hamming_distance(fingerprints)
    for group in group_by(
        zip(rows, fingerprints), lambda pair: component_by_fingerprint[pair[1]]
    ).values():
        min_doc_id = min(
            (row[0] for row, _ in group if row[0] is not None), default=None
        )
        yield [(row, fingerprint, min_doc_id) for row, fingerprint in group]


def to_cluster_sets(labels_df):
    groups = group_by(labels_df.collect(), lambda row: row.label).values()
    return {frozenset(row[0] % 2**64 for row in group) for group in groups}


def make_near_duplicate_rows():
    rng = random.Random(3)
    base_text = generate_text(rng, 500)
    return make_edge_case_rows() + [
        (100 + n, f"{base_text} {generate_text(rng, n // 4)}", "en", "web")
        for n in range(60)
    ]


def test_fingerprints_and_components_match_reference_on_edge_cases(spark):
    rows = make_near_duplicate_rows()
    expected = [
        (row[0], fingerprint - 2**64 * (fingerprint >= 2**63), min_doc_id)
        for group in reference_document_clusters(rows)
        for row, fingerprint, min_doc_id in group
    ]
    assert_rows_equal(
        simhash.near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


def test_job_matches_reference_on_sample_data(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_tables, "documents")
    ]
    groups = reference_document_clusters(rows)
    expected = [
        (row[0], f"{fingerprint:016x}", min_doc_id)
        for group in groups
        for row, fingerprint, min_doc_id in group
    ]
    assert_rows_equal(jobs.near_duplicates(spark, sample_tables), expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    docs = create_documents_df(spark, rows)
    deduped_rows = collect_document_rows(simhash.drop_near_duplicates(docs), docs)
    groups = list(reference_document_clusters(rows))
    assert len(deduped_rows) == len(groups)
    assert all(
        any(
            row in deduped_rows and row[0] == min_doc_id for row, _, min_doc_id in group
        )
        for group in groups
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_shingle_length_is_configurable(spark):
    text = "A b C d e F g"
    fingerprint_df = spark.range(1).select(
        simhash.fingerprint(lit(text), SimHashRules(shingle_words=5))
    )
    assert fingerprint_df.first()[0] % 2**64 == reference_fingerprint(text, 5)


@pytest.mark.parametrize(
    "rules", [SimHashRules(max_bucket=40), SimHashRules(3, 1, 42, 2, 16)]
)
def test_splits_oversized_buckets_without_losing_edges(spark, rules):
    rng = random.Random(4)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [63, *rng.sample(range(63), 27)]
    flips = (rng.sample(flippable_bits, rng.randint(1, 9)) for _ in range(1500))
    values = {
        base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
        for flipped_bits in flips
    }
    values |= {rng.getrandbits(64) for _ in range(200)}
    signed_values = np.array(list(values), np.uint64).view(np.int64)
    fingerprints = create_local_df(
        spark, zip(signed_values.tolist()), "fingerprint long"
    )

    expected = {
        group
        for group in group_by_hamming_distance(values, rules.max_distance).values()
        if len(group) > 1
    }
    assert to_cluster_sets(simhash.hamming_components(fingerprints, rules)) == expected
    bucket_sizes = (
        simhash._build_candidate_buckets(fingerprints, rules).groupBy("bucket").count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= rules.max_bucket


@pytest.mark.parametrize("max_task_links", [10**6, 20], ids=["one step", "many steps"])
def test_finds_connected_components_of_path_and_star_graphs(spark, max_task_links):
    path_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges = [*path_edges, *star_edges, *star_edges[:9], (2001, 2000), (2000, 2001)]
    edges_df = create_local_df(spark, [*edges, (3000, 3000), (None, 5)], EDGE_SCHEMA)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_cluster_sets(connected_components(edges_df, max_task_links)) == set(
        expected.values()
    )


def test_rejects_rules_that_could_lose_edges():
    with pytest.raises(ValueError, match="outnumber"):
        SimHashRules(max_distance=6)
    with pytest.raises(ValueError, match="cannot be split"):
        SimHashRules(max_bucket=7)
