"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime

import pytest

from slotwise.plans import evaluation, features, preparation, reports
from tests.support import assert_rows_equal, store


@pytest.fixture
def table(tmp_path, tiny_tables):
    """Provide a helper that writes tuples with the given columns and returns the data directory."""

    def write_rows(table_name, columns, rows, **constants):
        row_dicts = [constants | dict(zip(columns.split(), row)) for row in rows]
        return store(tmp_path, table_name, row_dicts, tiny_tables)

    return write_rows


def test_category_coverage_counts_each_restaurant_once(spark, table):
    categories = [
        "Pizza, Bars",
        "Pizza,Pizza",
        "Pizza, Restaurants",
        "Bars, Thai",
        None,
    ]
    data_dir = table("businesses", "business_id categories", zip("abcde", categories))
    expected = [
        ("Pizza", 3, 1, 3, 0.6, True),
        ("Bars", 2, 2, 4, 0.8, True),
        ("Thai", 1, 3, 4, 0.8, False),
    ]
    assert_rows_equal(reports.category_coverage(spark, data_dir), expected)


def test_histograms_include_upper_bound_and_keep_empty_bins(spark, table):
    rows = [("a", 1.0, 0), ("b", 3.0, 80), ("c", 5.0, 3), ("d", None, None)]
    data_dir = table("businesses", "business_id stars review_count", rows)
    histograms_df = reports.business_histograms(spark, data_dir)
    assert histograms_df.count() == 25 + 80 + 80
    non_empty_bins = {
        "stars": {0: 1, 12: 1, 24: 1},
        "review_count": {0: 1, 3: 1, 79: 1},
        "log_review_count": {0: 2, 25: 1, 79: 1},
    }
    assert_rows_equal(
        histograms_df.where("business_count > 0").select(
            "measure", "bin", "business_count"
        ),
        [
            (measure, *bin_count)
            for measure, bins in non_empty_bins.items()
            for bin_count in bins.items()
        ],
    )


def test_ece_by_quartile_merges_duplicate_bin_edges(spark, table):
    # Positions 1, 1, 1, 2 and 4 give bin edges 1, 2 and 4. The constant price produces no bins.
    rows = [
        (1, 1, 0.15, 0),
        (2, 1, 0.15, 1),
        (3, 1, 0.85, 1),
        (4, 2, 0.85, 0),
        (5, 4, 0.25, 0),
    ]
    constants = {
        "bid_amount": 1.0,
        "shown_at": datetime(2025, 1, 1),
        "campaign_id": "c",
    }
    columns = "impression_id ad_position y_prob click"
    data_dir = table("scored_impressions", columns, rows, split="test", **constants)
    expected = [
        ("ad_position", 1, 1.0, 2.0, 4, 0.5, 0.5, (0.7 + 0.7) / 4),
        ("ad_position", 2, 2.0, 4.0, 1, 0.25, 0.0, 0.25),
    ]
    assert_rows_equal(evaluation.ece_by_quartile(spark, data_dir), expected)


def test_temporal_resplit_keeps_tied_timestamps_in_same_split(spark, table):
    timestamps = [datetime(2025, 1, day) for day in (1, 2, 3, 4, 5, 6, 7, 7, 8, 9)]
    rows = [(impression_id, ts, ts) for impression_id, ts in enumerate(timestamps)]
    data_dir = table(
        "ad_impressions", "impression_id shown_at logged_at", rows, campaign_id="c"
    )
    resplit_df = preparation.temporal_resplit(spark, data_dir).select(
        "impression_id", "new_split"
    )
    assert_rows_equal(resplit_df, enumerate(["train"] * 8 + ["val", "test"]))


def test_match_signals_reflect_user_review_history(spark, table):
    businesses = [
        ("t", "Tempe", "Thai", "1"),
        ("s", "Reno", "Sushi", "4"),
        ("r", "Reno", "Thai", "2"),
    ]
    business_rows = [
        (*row[:3], {"RestaurantsPriceRange2": row[3]}) for row in businesses
    ]
    table(
        "businesses",
        "business_id city categories attributes",
        business_rows,
        stars=4.0,
        review_count=1,
    )
    review_defaults = {"user_id": "u", "stars": 3.0, "review_date": "2024-01-01"}
    table("reviews", "review_id business_id", zip("123", "tts"), **review_defaults)
    impressions = [(1, "u", "t"), (2, "u", "s"), (3, "u", "r"), (4, "new", "t")]
    timestamps = dict.fromkeys(("shown_at", "logged_at"), datetime(2025, 1, 1))
    columns = "impression_id user_id business_id"
    data_dir = table(
        "ad_impressions", columns, impressions, campaign_id="c", **timestamps
    )
    signals_df = features.impression_match_signals(
        spark, data_dir, rare_cuisine_threshold=1
    )
    assert_rows_equal(
        signals_df, [(1, 1, 1, 1.0), (2, 0, 0, 2.0), (3, 1, 0, 0.0), (4, 0, 0, None)]
    )
