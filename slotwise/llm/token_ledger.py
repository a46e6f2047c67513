"""Incrementally maintained token totals by source, language and tokenizer version.

After an initial full count of the corpus, only inserted, deleted and updated documents are counted,
and their signed deltas are added to the stored totals. Sums use partial aggregation, so large
sources do not cause task skew.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from slotwise.sources import files
from slotwise.sources.tables import create_local_df

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` per row and tokenizer.

    ``tokenizers`` maps each version to a function that counts the tokens in a column. All
    tokenizers share a single scan of the texts, and other columns are ignored.
    """
    count_structs = [
        struct(
            lit(version).alias("tokenizer"),
            count_fn("text").cast("long").alias("tokens"),
        )
        for version, count_fn in tokenizers.items()
    ]
    return docs.select("doc_id", "source", "lang", inline(array(*count_structs)))


def _build_deltas(
    counts_df: DataFrame, document_delta: int, token_delta: Column
) -> DataFrame:
    return counts_df.select(
        *[col(key).cast("string") for key in GROUP_KEYS],
        lit(document_delta).cast("long").alias("documents"),
        token_delta.cast("long").alias("tokens"),
    )


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas for inserted documents, treating null token counts as zero."""
    return _build_deltas(counts_df, 1, zeroifnull("tokens"))


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas for deleted documents, given the token counts previously recorded for them."""
    return _build_deltas(counts_df, -1, -zeroifnull("tokens"))


def update_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose count changed from ``previous_tokens`` to ``tokens``.

    If a document's source or language changes, use a delete and an insert instead.
    """
    return _build_deltas(
        counts_df, 0, zeroifnull("tokens") - zeroifnull("previous_tokens")
    )


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a shared ``folder``, supporting one writer and concurrent readers.

    Each commit writes the totals to a new snapshot directory, then creates an empty marker file
    whose name encodes the sequence number, batch hash and snapshot directory. The marker is created
    atomically, so an interrupted commit has no effect and is safe to retry.
    """

    spark: SparkSession
    folder: str

    def _commits(self) -> list[list[str]]:
        marker_names = files.list_directory(
            self.spark, files.join_path(self.folder, "commits")
        )
        commits = [name.split("-") for name in marker_names]
        if [int(sequence) for sequence, _, _ in commits] != list(range(len(commits))):
            raise RuntimeError(
                f"The commits in {self.folder} are incomplete or from two writers"
            )
        return commits

    def _totals_after(self, commits: list[list[str]]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], TOTALS_SCHEMA)
        _, _, version = commits[-1]
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            files.join_path(self.folder, "totals", version)
        )

    def totals(self) -> DataFrame:
        """Return document and token totals by source, language and tokenizer, keeping null keys."""
        return self._totals_after(self._commits())

    def commit(self, deltas_df: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of deltas idempotently; return False if its id was already committed.

        Can be used as a ``foreachBatch`` callback. Batches may arrive out of order, so a total can
        be temporarily negative if a delete arrives before its insert. Keys whose totals are both
        zero are dropped. Rows within a batch are not deduplicated, and empty batches are still
        committed.
        """
        commits = self._commits()
        batch_hash = sha256(str(batch_id).encode()).hexdigest()
        if any(batch_hash == committed_hash for _, committed_hash, _ in commits):
            return False
        totals_df = (
            self._totals_after(commits)
            .unionByName(deltas_df.select(*GROUP_KEYS, "documents", "tokens"))
            .groupBy(*GROUP_KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((col("documents") != 0) | (col("tokens") != 0))
        )
        version = uuid.uuid4().hex
        totals_df.write.parquet(files.join_path(self.folder, "totals", version))
        if self._commits() != commits:
            raise RuntimeError(
                f"Another writer committed to {self.folder}; repeat this batch"
            )
        marker_path = files.join_path(
            self.folder, "commits", f"{len(commits):012d}-{batch_hash}-{version}"
        )
        files.write_bytes(self.spark, marker_path, b"")
        return True
