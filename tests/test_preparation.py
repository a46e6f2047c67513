"""Tests for ingestion, outputs and input validation in the preparation jobs."""

import pytest
from pyspark.sql.functions import lit

from slotwise.operators import audit
from slotwise.operators.encoding import IMPRESSION_FEATURES
from slotwise.plans import preparation
from slotwise.plans.preparation_sql import LINE_STATUSES_SQL
from slotwise.sources import files
from slotwise.sources.delivery import SOURCE_FILES
from slotwise.sources.tables import read_table, write_table
from tests.by_hand import group_by
from tests.support import assert_rows_equal, records, run_sql, read_rows


def test_ingest_preserves_line_order_and_skips_missing_file(
    spark, awkward_tables, tmp_path
):
    lines_by_file = group_by(
        read_rows(awkward_tables, "dump_lines"), lambda row: row["source_file"]
    )
    for name in ("business.json", "review.json"):
        (tmp_path / name).write_text(
            "".join(f"{row['raw_line']}\n" for row in lines_by_file[name])
        )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    result_df = preparation.ingest_restaurant_dump(small_partition_session, tmp_path)

    _, expected = run_sql(
        f"FROM ({LINE_STATUSES_SQL}) ORDER BY line_id", awkward_tables
    )
    actual = result_df.orderBy("source_file", "line_id").collect()
    assert [row[1:] for row in actual] == [
        row[1:] for row in expected if row[1] != "user.json"
    ]
    assert len({row.line_id for row in actual}) == len(actual)


def test_ingest_writes_kept_and_quarantined_records_idempotently(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        result_df = preparation.ingest_restaurant_dump(
            spark, awkward_tables, output_dir=tmp_path
        )
    outcomes = group_by(records(result_df), lambda row: row["outcome"])
    for file in SOURCE_FILES:
        expected_ids = [
            row["record_id"]
            for row in outcomes["kept"]
            if row["source_file"] == file.name
        ]
        written_rows = read_rows(tmp_path, file.table)
        assert sorted(row[file.id_field] for row in written_rows) == sorted(
            expected_ids
        )
        assert written_rows[0].keys() == read_rows(awkward_tables, file.table)[0].keys()
    quarantined_ids = sorted(
        row["line_id"] for row in read_rows(tmp_path, "malformed_lines")
    )
    assert quarantined_ids == sorted(row["line_id"] for row in outcomes["malformed"])


def test_audit_reports_missing_and_mistyped_columns(spark, tiny_tables, tmp_path):
    businesses_df = read_table(spark, tiny_tables, "businesses")
    with pytest.raises(ValueError, match="businesses lacks the required columns: city"):
        audit.BUSINESSES.audit(businesses_df.drop("city"))
    with pytest.raises(TypeError, match="businesses.stars must be number, not string"):
        audit.BUSINESSES.audit(businesses_df.withColumn("stars", lit("4")))
    with pytest.raises(FileNotFoundError, match="businesses.parquet"):
        preparation.source_table_audit(spark, tmp_path)


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_audit_accepts_date_and_timestamp_types(spark, kind):
    member_since = lit("2020-05-01 10:00:00.123").cast(kind).alias("member_since")
    users_df = spark.range(1).select(lit("u1").alias("user_id"), member_since)
    assert audit.USERS.valid_rows(users_df).count() == 1


def test_splits_are_written_unchanged_and_overwritten_on_rerun(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        preparation.split_impression_log(spark, awkward_tables, output_dir=tmp_path)
    splits = group_by(
        read_rows(awkward_tables, "ad_impressions"), lambda row: row["split"]
    )
    for name in ("train", "val", "test"):
        assert sorted(map(repr, read_rows(tmp_path, name))) == sorted(
            map(repr, splits[name])
        )
    fields = files.read_json(spark, tmp_path / "schema.json")["fields"]
    assert [field["name"] for field in fields] == list(splits["train"][0])


def test_category_encoding_round_trips(spark, awkward_tables, tmp_path):
    encoded = records(
        preparation.encode_impressions(spark, awkward_tables, output_dir=tmp_path)
    )
    codes = group_by(read_rows(tmp_path, "category_codes"), lambda row: row["feature"])
    city_by_code = {row["code"]: row["value"] for row in codes["restaurant_city"]}
    assert {
        row["impression_id"]: city_by_code[row["restaurant_city"]] for row in encoded
    } == {
        row["impression_id"]: (
            "nan" if row["restaurant_city"] is None else row["restaurant_city"]
        )
        for row in read_rows(awkward_tables, "ad_impressions")
    }


def test_feature_config_covers_only_the_columns_present(
    spark, awkward_tables, tmp_path
):
    impressions_df = read_table(spark, awkward_tables, "ad_impressions")
    write_table(
        impressions_df.select("time_of_day", "bid_amount"), tmp_path, "ad_impressions"
    )
    config_df = preparation.impression_feature_config(
        spark, tmp_path, output_dir=tmp_path
    )
    assert_rows_equal(
        config_df, [("time_of_day", "sparse", 3, 8), ("bid_amount", "dense", None, 0)]
    )
    saved_config = files.read_json(spark, tmp_path / "feature_config.json")
    assert saved_config["time_of_day"] == {
        "type": "sparse",
        "vocab_size": 3,
        "embedding_dim": 8,
    }
    with pytest.raises(ValueError, match="none of the features"):
        IMPRESSION_FEATURES.present_in(impressions_df.select("click"))
