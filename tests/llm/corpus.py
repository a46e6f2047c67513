"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from slotwise.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key digest claim winner place size draw shard span kept label fingerprint stratum model"
    " start repeat first tokens a.b"
).split()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, in pure Python."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences and paragraphs of random synthetic words."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "ban",
        "o",
        "pri",
        "dol",
        "ve",
        "ni",
    ]
    separators = [" "] * 30 + [", "] * 2 + [". "] * 3 + [".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, ties, and duplicate rows and ids."""
    rng = random.Random(1)
    common_text = generate_text(rng, 120)
    other_text = generate_text(rng, 80)
    long_text = generate_text(rng, 120_000)
    return [
        (5, common_text, "en", "web"),
        (5, common_text, "en", "web"),
        (5, other_text, "en", "web"),
        (None, common_text, None, None),
        (None, generate_text(rng, 70), "en", None),
        (None, None, None, None),
        (-3, common_text.replace(" ", " \t"), None, "web"),
        (2**62, other_text.upper(), "de", "Books"),
        (7, None, "en", "web"),
        (8, "", "en", "blank"),
        (9, " \t\r\n\v\f", "en", "blank"),
        (10, "one", "en", "web"),
        (11, "Two\xa0words here \x00 😀\x1c", "en", "é"),
        (12, long_text, "en", "Books"),
        (13, f"{other_text} {long_text[-4000:]}", "en", "Books"),
        (14, "x" * 300_000, "en", "web"),
        (15, "again " * 400, "en", "web"),
        (16, "again " * 90, "en", "web"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of null-padded rows, with extra columns to test name collisions."""
    df = create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("a_map")
    ).coalesce(3)


def collect_document_rows(result_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert that the schema and extra columns of ``input_df`` are preserved, and collect the four main columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(list(row[4:-1]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return sorted((tuple(row[:4]) for row in rows), key=repr)
