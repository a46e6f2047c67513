"""Test that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from slotwise.sources.tables import read_table
from slotwise.sources.workspace import stage
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import records, store


def run_stages(spark, docs):
    for _, transform in corpus_pipeline.STAGES:
        yield (docs := stage(transform(spark, docs, "unused")))


def test_drops_only_low_quality_and_duplicate_documents_at_expected_stages(
    spark, tiny_tables, tmp_path
):
    rng = random.Random(13)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(60)} | {
        60: generate_text(rng, 5000)
    }
    clean_ids = set(texts)
    texts[100], texts[101] = "too short", texts[1].replace(" ", "### ")
    texts[200], texts[300] = texts[2], f"{texts[60]} more"
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "en",
            "source": "ab"[n % 2],
            "n_chars": len(text),
        }
        for n, text in texts.items()
    ]
    data_dir = store(tmp_path, "documents", rows, tiny_tables)
    *filter_outputs, mixed, tokenized = map(
        records, run_stages(spark, read_table(spark, data_dir, "documents"))
    )

    ids_by_stage = [
        sorted(row["doc_id"] for row in output) for output in filter_outputs
    ]
    assert ids_by_stage == [
        sorted(clean_ids | duplicate_ids)
        for duplicate_ids in ({200, 300}, {300}, set())
    ]
    clean_word_count = sum(len(words_of(texts[doc_id])) for doc_id in clean_ids)
    assert sum(len(words_of(row["text"])) for row in mixed) == pytest.approx(
        1.5 * clean_word_count, rel=0.01
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert Counter(row["doc_id"] for row in tokenized) == Counter(
        row["doc_id"] for row in mixed
    )
    assert sorted(records(corpus_pipeline.run(spark, data_dir)), key=repr) == sorted(
        tokenized, key=repr
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_stages_preserve_schema_on_edge_cases(spark, rows):
    docs = create_documents_df(spark, rows)
    *corpora, tokenized = run_stages(spark, docs)
    assert all(corpus.dtypes == docs.dtypes for corpus in corpora)
    assert tokenized.count() == corpora[-1].count() >= bool(rows)
