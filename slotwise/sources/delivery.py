"""Reader for the review site's raw data dump: three JSON Lines files, read as numbered lines."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from slotwise.sources import files
from slotwise.sources.tables import create_local_df, read_table, table_path

logger = logging.getLogger(__name__)


class SourceFile(NamedTuple):
    """A raw source file with its target table and record ID field."""

    name: str
    table: str
    id_field: str


BUSINESS_FILE = SourceFile("business.json", "businesses", "business_id")
REVIEW_FILE = SourceFile("review.json", "reviews", "review_id")
USER_FILE = SourceFile("user.json", "site_users", "user_id")
SOURCE_FILES = (BUSINESS_FILE, REVIEW_FILE, USER_FILE)


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw dump as ``line_id``, ``source_file`` and ``raw_line`` columns.

    ``folder`` contains either a ``dump_lines`` table with these columns or the raw files.
    Line IDs increase within each file. Missing files are skipped.
    """
    files.require_path(spark, folder, "delivery folder")
    if files.exists(spark, table_path(folder, "dump_lines")):
        return read_table(spark, folder, "dump_lines")

    # Each task reads one file block, whose line count is less than twice its size in bytes. The
    # block offset and the partition's row index therefore give ordered IDs without a shuffle.
    partition_row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    line_position = 2 * col("_metadata.file_block_start") + partition_row_index
    lines = create_local_df(
        spark, [], "line_id bigint, source_file string, raw_line string"
    )
    for index, source in enumerate(SOURCE_FILES):
        path = files.join_path(folder, source.name)
        if not files.exists(spark, path):
            logger.warning("Skipping the absent file %s", path)
            continue
        line_id = line_position * len(SOURCE_FILES) + index
        lines = lines.union(
            spark.read.text(path).select(line_id, lit(source.name), "value")
        )
    return lines
