"""Corpus jobs. Each reads a full table from a directory and returns one operator's result."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2

from slotwise.llm import substring_dedup, warc
from slotwise.llm.chat_layouts import collect_turns
from slotwise.llm.chat_template import ChatTemplate
from slotwise.llm.exact_dedup import exact_duplicate_groups
from slotwise.llm.html_extraction import main_text
from slotwise.llm.mixing import Mix, plan_mix
from slotwise.llm.piece_codec import piece_count, round_trip
from slotwise.llm.piece_model import load_piece_model
from slotwise.llm.quality import QualityRules, evaluate_quality
from slotwise.llm.simhash import near_duplicate_groups
from slotwise.llm.text import normalize_whitespace, word_count
from slotwise.llm.token_ledger import TokenLedger, count_tokens, insert_deltas
from slotwise.sources.tables import read_table
from slotwise.sources.workspace import resolve_output_dir

TRAINING_MIX = Mix(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and index each page's verified payload."""
    archive_dir = resolve_output_dir(spark, output_dir, "archive_pages")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.payload_index(warc.read_archives(spark, archive_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_quality(
    spark: SparkSession, data_dir: str, *, tail_share: float = QualityRules.tail_share
) -> DataFrame:
    """Evaluate each document's quality relative to others with the same language and source."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, QualityRules(tail_share=tail_share))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and identify the one to keep."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by SimHash fingerprints within Hamming distance 3."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    window_words: int = substring_dedup.WINDOW_WORDS,
) -> DataFrame:
    """Remove passages that appear in an earlier document, and hash the remaining words."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = substring_dedup.remove_repeated_passages(docs, window_words)
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = TRAINING_MIX.weights,
    budget: float = TRAINING_MIX.budget,
    max_epochs: int = TRAINING_MIX.max_epochs,
    seed: int = TRAINING_MIX.seed,
) -> DataFrame:
    """Mix the sources by weight, and return the number of words sampled from each document."""
    mix = Mix(weights, budget, max_epochs, seed=seed)
    return plan_mix(read_table(spark, data_dir, "documents"), mix).drop("excerpts")


def token_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return each row's token count and the SHA-256 hashes of its token ids and decoded text."""
    encoded = docs.select(
        "doc_id", round_trip("text", load_piece_model(model_file)).alias("coded")
    )
    return encoded.select(
        "doc_id",
        (length("coded.packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("coded.packed_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, and hash both results."""
    return token_digests(read_table(spark, data_dir, "documents"), model_file)


def word_and_piece_counts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Count the words and SentencePiece tokens in each document."""
    model = load_piece_model(model_file)
    tokenizers = {"words": word_count, model.version: partial(piece_count, model=model)}
    return count_tokens(docs, tokenizers)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_id: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Add the documents to the token ledger in the output directory, and return its totals.

    ``batch_id`` defaults to the data directory path, so reruns are idempotent.
    """
    ledger = TokenLedger(spark, resolve_output_dir(spark, output_dir, "token_totals"))
    counts = word_and_piece_counts(read_table(spark, data_dir, "documents"), model_file)
    ledger.commit(insert_deltas(counts), batch_id or str(data_dir).rstrip("/"))
    return ledger.totals()


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with a loss mask over the assistant's turns."""
    parts = collect_turns(read_table(spark, data_dir, "conversations"))
    rendered = parts.withColumn("chat", ChatTemplate().render(col("turns")))
    return rendered.select("conv_id", "part", "parts", "chat.*")
