"""Tests that multi-step jobs scan their large input once, including any eager actions."""

from slotwise.operators import segments
from slotwise.operators.feature_store import FeatureStore
from slotwise.plans.evaluation import CATEGORY_SEGMENTS, NUMBER_SEGMENTS
from slotwise.sources.tables import read_table


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator counting rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_feature_store_scans_reviews_once(spark, tiny_tables, tmp_path):
    table_names = ("businesses", "reviews", "site_users")
    businesses_df, reviews_df, users_df = (
        read_table(spark, tiny_tables, name) for name in table_names
    )
    instrumented_df, rows_read = with_read_counter(reviews_df)
    FeatureStore.fit(businesses_df, instrumented_df, users_df, tmp_path)
    assert rows_read.value == reviews_df.count()


def test_quality_report_scans_scores_once(spark, tiny_tables):
    scored_df = segments.with_score(
        read_table(spark, tiny_tables, "scored_impressions")
    )
    instrumented_df, rows_read = with_read_counter(scored_df)
    segments.quality_report(
        instrumented_df, CATEGORY_SEGMENTS + NUMBER_SEGMENTS, "user_id"
    ).collect()
    assert rows_read.value == scored_df.count()
