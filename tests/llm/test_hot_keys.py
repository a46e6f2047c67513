"""Test that operator results are unchanged with broadcast joins disabled and hot keys salted."""

import random

import pytest

from slotwise.llm import jobs, jobs_sql
from slotwise.llm.components import EDGE_SCHEMA, connected_components
from slotwise.llm.simhash import near_duplicate_groups
from slotwise.sources.tables import create_local_df, read_table
from tests.llm.corpus import generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    store,
)

NUM_ROWS = 750

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def hot_tables(tmp_path, tiny_tables):
    """Write synthetic skewed tables where every third document and page duplicates the first."""
    texts = [
        generate_text(random.Random(i if i % 3 else 0), 60) for i in range(NUM_ROWS)
    ]
    pages = [{"page_id": i, "html": text} for i, text in enumerate(texts)]
    documents = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    store(tmp_path, "pages", pages, tiny_tables)
    return store(tmp_path, "documents", documents, tiny_tables)


def test_archive_deduplicates_hot_payload(spark, hot_tables):
    archived = jobs.archive_pages(spark, hot_tables)
    assert "_salt" in get_physical_plan(archived)
    assert_matches_sql(archived, jobs_sql.ARCHIVED_PAYLOADS, hot_tables)


def test_removes_hot_passage(spark, hot_tables):
    cleaned = jobs.repeated_passages(spark, hot_tables)
    assert_matches_sql(cleaned, jobs_sql.REMAINING_WORDS, hot_tables)


def test_hot_fingerprint_forms_single_group(spark, hot_tables):
    groups = near_duplicate_groups(read_table(spark, hot_tables, "documents"))
    assert "_salt" in get_physical_plan(groups)
    assert_rows_equal(
        groups.drop("fingerprint"), [(i, i if i % 3 else 0) for i in range(NUM_ROWS)]
    )


def test_disconnected_hubs_form_separate_components(spark):
    edges = [
        (0 if node % 2 == 0 else NUM_ROWS + 1, node) for node in range(1, NUM_ROWS)
    ]
    labels = connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
    sizes = labels.groupBy("label", (labels.node % 2).alias("parity")).count()
    assert_rows_equal(sizes.drop("label"), [(0, NUM_ROWS // 2), (1, NUM_ROWS // 2 + 1)])
    assert labels.select("label").distinct().count() == 2
