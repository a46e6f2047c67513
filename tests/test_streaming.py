"""Tests that streams match batch results regardless of micro-batching, redelivery or failures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotwise.sources import files
from slotwise.streaming import campaigns, listings, monitor
from tests.support import run_sql, read_rows

# Per job: source table, arrival order columns, and whether rows can be redelivered.
STREAM_INPUTS = {
    listings.stream_sponsored_listings: ("ad_requests", ["user_id"], True),
    campaigns.stream_campaign_windows: (
        "ad_impressions",
        ["logged_at", "impression_id"],
        True,
    ),
    campaigns.stream_budget_pacing: (
        "ad_impressions",
        ["logged_at", "impression_id"],
        True,
    ),
    monitor.stream_calibration_monitor: (
        "scored_impressions",
        ["impression_id"],
        False,
    ),
}


class IncrementalSource:
    """A file source that writes one table to a data directory in three chunks."""

    def __init__(self, source: str, folder: Path, table: str, order: list[str]) -> None:
        self.folder = str(folder)
        self.inbox = folder / f"{table}.parquet"
        self.inbox.mkdir(parents=True)
        for name in ("campaigns", "model_embeddings", "model_layers"):
            pq.write_table(
                pq.read_table(f"{source}/{name}.parquet"), folder / f"{name}.parquet"
            )
        arrow_table = pq.read_table(f"{source}/{table}.parquet")
        self.rows = arrow_table.sort_by([(name, "ascending") for name in order])

    def deliver(self, chunk_index: int) -> None:
        chunk_size = len(self.rows) // 3 + 1
        file_index = len(list(self.inbox.iterdir()))
        path = self.inbox / f"{file_index}.parquet"
        pq.write_table(self.rows.slice(chunk_index * chunk_size, chunk_size), path)
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))


def fail_after(method):
    def wrapper(*args):
        method(*args)
        raise OSError("stopped before the batch was committed")

    return wrapper


def test_late_impressions_are_quarantined_and_counted(spark, awkward_tables, tmp_path):
    campaigns.stream_campaign_windows(spark, awkward_tables, output_dir=tmp_path)
    _, late_ids = run_sql(
        """SELECT DISTINCT impression_id FROM ad_impressions
        WHERE logged_at > shown_at + INTERVAL 1 HOUR ORDER BY 1""",
        awkward_tables,
    )
    assert (
        sorted(
            (row["impression_id"],) for row in read_rows(tmp_path, "late_impressions")
        )
        == late_ids
    )
    assert files.read_json(spark, tmp_path / "late.json") == {
        "late_impressions": len(late_ids)
    }


def test_invalid_requests_are_quarantined_with_their_reason(
    spark, awkward_tables, tmp_path
):
    listings_df = listings.stream_sponsored_listings(
        spark, awkward_tables, output_dir=tmp_path
    )
    rejected = read_rows(tmp_path, "rejected_requests")
    assert {row["reason"] for row in rejected} == {
        "empty",
        "bad_candidate",
        "no_time",
        "no_user",
    }
    request_ids = {
        row["request_id"] for row in read_rows(awkward_tables, "ad_requests")
    }
    assert len(rejected) + listings_df.select("request_id").distinct().count() == len(
        request_ids
    )
