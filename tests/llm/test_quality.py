"""Tests for text statistics, robust covariance estimation and the quality filter built on them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from slotwise.llm import jobs
from slotwise.llm.quality import drop_low_quality, evaluate_quality
from slotwise.llm.robust_covariance import chi_square_quantile, fit_robust_models
from slotwise.llm.text_statistics import text_statistics
from slotwise.sources.tables import create_local_df
from tests.llm.corpus import (
    collect_document_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, records, read_rows


def reference_counts(text):
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    num_symbols, num_uppercase, num_digits = (
        len(re.findall(c, text)) for c in ("[#*$%&|<>]", "[A-Z]", "[0-9]")
    )
    counts = len(words), sum(map(len, words)), num_symbols, len(lines) - len(set(lines))
    return *counts, len(repeated_positions), len(lines), num_uppercase, num_digits


def test_text_statistics_match_reference(spark):
    rng = random.Random(6)
    fragments = ["a", "a", "B", "é#", "<7", " ", " ", " ", "\n", "\n", "\r", "\xa0"]
    random_rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)]
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        (0, "a a a a"),
        (0, "a b"),
        (0, "a b c\n \n \na b c\na b c "),
    ]
    stats_df = create_documents_df(spark, rows).select(
        text_statistics("text").alias("counts")
    )
    assert_rows_equal(
        stats_df.select("counts.*"), [reference_counts(row[1]) for row in rows]
    )


def test_chi_square_quantiles_match_known_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 5), (0.999, 6)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 12.833, 22.458], abs=1e-3)


def test_fit_tolerates_one_third_outliers_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(7)
    true_params = {
        1: ([0, 0], [[100, 80], [80, 100]]),
        2: ([500, -200], [[400, -150], [-150, 100]]),
    }
    rows = [(3, [1.0, 2.0]), *[(4, [5.0, 5.0])] * 10]
    for stratum, (center, covariance) in true_params.items():
        outliers = rng.normal(
            np.add(center, [45, -45 if stratum == 1 else 45]), 3, (1500, 2)
        )
        points = np.vstack(
            [rng.multivariate_normal(center, covariance, 3000), outliers]
        )
        rows += [(stratum, point) for point in points.tolist()]
    points = create_local_df(spark, rows, "stratum long, point array<double>")

    def fit_by_stratum(df):
        return {
            row["stratum"]: row["model"] for row in records(fit_robust_models(df, 2))
        }

    models = fit_by_stratum(points)
    for stratum, (center, covariance) in true_params.items():
        whitening = np.reshape(models[stratum]["whitening"], (2, 2))
        assert models[stratum]["center"] == pytest.approx(center, abs=1.5)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            np.array(covariance), rel=0.2
        )
    assert models[3]["center"] == [1, 2] and models[4]["whitening"] == [1, 0, 0, 1]
    assert fit_by_stratum(points.repartition(5)) == models


def test_detects_outliers_per_source(spark):
    rng = random.Random(8)

    def generate_tabular_text():
        return " | ".join(words_of(generate_text(rng, 100)))

    # Tabular text is an outlier in a prose source but normal in a tabular source.
    # A very small source has no baseline of its own.
    clean_rows = [
        (n, generate_text(rng, rng.choice([50, 200, 5000])), "en", "web")
        for n in range(90)
    ]
    clean_rows += [
        (100 + n, generate_tabular_text(), "en", "tables") for n in range(35)
    ]
    clean_rows += [
        (200, generate_text(rng, 90), "en", None),
        (None, generate_text(rng, 90), None, None),
        clean_rows[0],
    ]
    low_quality_rows = [(n, generate_tabular_text(), "en", "web") for n in range(25)]
    low_quality_rows += [
        (300, generate_tabular_text(), "en", "tiny"),
        (301, generate_text(rng, 200).upper(), "en", "web"),
        (302, " ".join(str(rng.getrandbits(20)) for _ in range(80)), "en", "web"),
        (
            303,
            " ".join("".join(words_of(generate_text(rng, 5))) for _ in range(80)),
            "en",
            "web",
        ),
        (304, generate_text(rng, 49), "en", "web"),
        (305, f"{generate_text(rng, 40)}\n" * 3, "en", "web"),
        (None, None, None, None),
    ]
    docs = create_documents_df(spark, clean_rows + low_quality_rows)
    assert collect_document_rows(drop_low_quality(docs), docs) == sorted(
        clean_rows, key=repr
    )


def test_rejects_document_on_duplicate_lines_alone(spark):
    rng = random.Random(9)

    def generate_with_duplicate_lines(num_unique_lines, num_repeats):
        unique_lines = [
            " ".join(words_of(generate_text(rng, 300))) for _ in range(num_unique_lines)
        ]
        return "\n".join(unique_lines + ["kalomi"] * num_repeats)

    # Synthetic data: the duplicate line ratio is 9/10 in document 100 and 1/3 in document 101.
    rows = [(n, generate_text(rng, 300), "en", "web") for n in range(60)]
    rows += [
        (100, generate_with_duplicate_lines(3, 37), "en", "web"),
        (101, generate_with_duplicate_lines(3, 3), "en", "web"),
    ]
    results = records(evaluate_quality(create_documents_df(spark, rows)))
    assert not any(row["base_failed"] for row in results)
    assert [row["doc_id"] for row in results if not row["kept"]] == [100]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, "short")], []],
    ids=["odd", "all short", "none"],
)
def test_returns_one_quality_result_per_row(spark, rows):
    results = records(evaluate_quality(create_documents_df(spark, rows)))
    assert Counter(row["doc_id"] for row in results) == Counter(row[0] for row in rows)
    for row in results:
        fails_base_rules = (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["base_failed"] == fails_base_rules == (row["distance"] is None)
        assert row["kept"] in ((False,) if fails_base_rules else (True, False))


def test_quality_results_agree_with_held_out_labels(spark, large_tables):
    results_by_id = {
        row["doc_id"]: row
        for row in records(jobs.document_quality(spark, large_tables))
    }
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]]["kept"])
        for label in read_rows(large_tables, "labels")
        if not results_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]
