"""Tests that the token ledger applies each delta batch exactly once across failures and retries."""

from collections import Counter

import pytest

from slotwise.llm import jobs
from slotwise.llm.text import word_count
from slotwise.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from slotwise.sources import files
from slotwise.sources.tables import create_local_df
from tests.by_hand import group_by
from tests.llm.corpus import create_documents_df, make_edge_case_rows, words_of
from tests.support import assert_rows_equal, records, read_rows

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer string, tokens long, previous_tokens long"
)
WEB = ("web", "en", "v1")
UNNAMED = (None, None, "v2")


def reference_totals(rows):
    for (lang, source), group_rows in group_by(rows, lambda row: row[2:4]).items():
        yield source, lang, "words", len(group_rows), sum(
            len(words_of(row[1])) for row in group_rows
        )


@pytest.mark.parametrize("order", ["load revise drop", "drop load drop revise load"])
def test_commits_are_idempotent_and_order_independent(spark, tmp_path, order):
    def create_counts_df(*rows):
        return create_local_df(spark, rows, TOKEN_COUNT_SCHEMA)

    deleted_row = ("web", "de", "v1", 3)
    batches = {
        "load": insert_deltas(
            create_counts_df(
                (*WEB, 10), (*WEB, 10), (*WEB, 7), (*UNNAMED, None), deleted_row
            )
        ),
        "revise": update_deltas(
            create_counts_df((*WEB, 4, 10), (*UNNAMED, 2**40, None))
        ),
        "drop": delete_deltas(create_counts_df((*WEB, 7), deleted_row)),
    }
    ledger = TokenLedger(spark, tmp_path)
    batch_ids = order.split()
    assert ledger.totals().isEmpty()
    committed = [ledger.commit(batches[batch_id], batch_id) for batch_id in batch_ids]
    assert committed == [
        batch_id not in batch_ids[:i] for i, batch_id in enumerate(batch_ids)
    ]
    assert ledger.commit(insert_deltas(create_counts_df()), "a/strange id-1")
    assert_rows_equal(
        TokenLedger(spark, tmp_path).totals(), [(*WEB, 2, 14), (*UNNAMED, 1, 2**40)]
    )


def test_failed_commit_leaves_totals_unchanged(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped before the commit was published")

    ledger = TokenLedger(spark, tmp_path)
    deltas = insert_deltas(create_local_df(spark, [(*WEB, 5)], TOKEN_COUNT_SCHEMA))
    ledger.commit(deltas, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_bytes", fail_write)
        ledger.commit(deltas, 1)
    assert_rows_equal(ledger.totals(), [(*WEB, 1, 5)])
    ledger.commit(deltas, 1)
    assert_rows_equal(ledger.totals(), [(*WEB, 2, 10)])

    (tmp_path / "commits" / "000000000001-another-writer").touch()
    with pytest.raises(RuntimeError, match="two writers"):
        ledger.totals()


def test_ledger_works_as_foreach_batch_sink(spark, tmp_path):
    create_local_df(spark, [(*WEB, 5), (*WEB, 6)], TOKEN_COUNT_SCHEMA).write.parquet(
        f"{tmp_path}/counts"
    )
    stream = (
        spark.readStream.schema(TOKEN_COUNT_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/counts")
    )
    ledger = TokenLedger(spark, tmp_path / "ledger")
    writer = (
        insert_deltas(stream)
        .writeStream.foreachBatch(ledger.commit)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert_rows_equal(ledger.totals(), [(*WEB, 2, 11)])


def test_totals_include_all_edge_case_rows(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path)
    ledger.commit(
        insert_deltas(
            count_tokens(
                create_documents_df(spark, make_edge_case_rows()), {"words": word_count}
            )
        ),
        0,
    )
    assert_rows_equal(ledger.totals(), reference_totals(make_edge_case_rows()))


def test_token_totals_job_is_idempotent(spark, tiny_tables, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(tiny_tables, "documents")]
    for _ in range(2):
        totals = jobs.token_totals(spark, tiny_tables, output_dir=tmp_path)
        assert_rows_equal(totals.where("tokenizer = 'words'"), reference_totals(rows))
    rows_per_tokenizer = Counter(
        row["tokenizer"].partition("@")[0] for row in records(totals)
    )
    assert rows_per_tokenizer["words"] == rows_per_tokenizer["piece_bpe_32k"]
