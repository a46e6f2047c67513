"""Daily calibration monitoring for the click model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from slotwise.functions.money import click_count
from slotwise.functions.probability import expected_calibration_error, log_loss
from slotwise.operators.reliability import MAX_CALIBRATION_ERROR
from slotwise.sources.tables import stream_table
from slotwise.sources.workspace import resolve_output_dir
from slotwise.streaming.sinks import MergedTable, run_stream

DAILY_CALIBRATION_SCHEMA = """
    day date, row_count bigint, clicks bigint, mean_pred double, logloss double, ece double,
    on_target boolean
"""


def daily_calibration(scored: DataFrame) -> DataFrame:
    """Compute daily log loss and calibration error from a batch or stream of scored impressions."""
    score, click = col("y_prob"), col("click")
    by_day = scored.where(score.isNotNull()).groupBy(
        col("shown_at").cast("date").alias("day")
    )
    return by_day.agg(
        count("*").alias("row_count"),
        click_count().alias("clicks"),
        avg(score).alias("mean_pred"),
        avg(log_loss(score, click)).alias("logloss"),
        expected_calibration_error(score, click).alias("ece"),
    ).withColumn("on_target", col("ece") < MAX_CALIBRATION_ERROR)


def stream_calibration_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the ``daily_calibration`` table up to date as scored impressions arrive.

    The state is only a few sums per day, so no watermark is needed and late rows are never dropped.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_calibration_monitor")
    table = MergedTable(folder, "daily_calibration", DAILY_CALIBRATION_SCHEMA)
    metrics = daily_calibration(
        stream_table(spark, data_dir, "scored_impressions", files_per_batch)
    )
    run_stream(
        metrics,
        folder,
        lambda batch_df, _: table.replace(batch_df),
        interval,
        output_mode="update",
    )
    return table.read(spark).select(*metrics.columns)
