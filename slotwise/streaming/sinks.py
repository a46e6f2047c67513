"""Streaming Parquet sinks with exactly-once semantics.

On restart, Spark replays the last micro-batch with the same id and the same rows. All sinks
use that id to make their writes idempotent.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from slotwise.sources import files
from slotwise.sources.tables import create_local_df, table_path
from slotwise.sources.workspace import staging_scope

# Partition date for rows with a null timestamp.
_NULL_DATE_SENTINEL = date(1970, 1, 1)


def run_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> None:
    """Run ``write_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    Returns once the files available at startup are processed. With an ``interval``, such as
    ``"1 minute"``, it polls for new files until stopped. Data staged by a micro-batch is
    released when that batch ends.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            write_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    query = (
        stream.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", files.join_path(folder, "progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class _Table:
    folder: str
    name: str
    schema: str

    @property
    def path(self) -> str:
        return table_path(self.folder, self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(spark, self.path):
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).drop("batch")

    def _partitions(
        self, spark: SparkSession, column: str, values: Iterable
    ) -> DataFrame:
        """Read the given partitions without listing the files in other partitions."""
        partition_dirs = {f"{column}={value}" for value in values} & set(
            files.list_directory(spark, self.path)
        )
        if not partition_dirs:
            return create_local_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *[files.join_path(self.path, name) for name in sorted(partition_dirs)]
        )

    def _replace_partitions(self, df: DataFrame, *columns: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*columns).parquet(self.path)


class AppendTable(_Table):
    """An append-only table with one partition per micro-batch."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition."""
        df.write.mode("overwrite").parquet(
            files.join_path(self.path, f"batch={batch_id}")
        )


@dataclass(frozen=True)
class ArrivalLog(_Table):
    """A deduplicated log of a stream's rows, partitioned by ``day`` and ``batch``.

    Duplicates share an id and timestamp, so a micro-batch is compared only with stored rows in
    its own days and time range. No watermark is needed, so late rows are never dropped.
    """

    id_column: str
    time_column: str

    @classmethod
    def of(
        cls, stream: DataFrame, folder: str, id_column: str, time_column: str
    ) -> "ArrivalLog":
        """Create a log for ``stream``, backed by the ``arrivals`` table in ``folder``."""
        schema = f"{stream.schema.toDDL()}, day date, batch bigint"
        return cls(folder, "arrivals", schema, id_column, time_column)

    def of_days(self, spark: SparkSession, days: Iterable) -> DataFrame:
        """Read the partitions for the given days."""
        return self._partitions(spark, "day", days)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within and across micro-batches, then store and return the new rows."""
        spark = batch_df.sparkSession
        timestamp = col(self.time_column)
        with_day = batch_df.withColumn(
            "day", coalesce(timestamp.cast("date"), lit(_NULL_DATE_SENTINEL))
        )
        days, min_time, max_time = with_day.agg(
            collect_set(col("day").cast("string")),
            F.min(timestamp).cast("string"),
            F.max(timestamp).cast("string"),
        ).first()
        bounds = [lit(bound).cast("timestamp_ntz") for bound in (min_time, max_time)]
        in_range = timestamp.isNull() | timestamp.between(*bounds)
        seen_rows = self.of_days(spark, days).where(
            in_range & (col("batch") < batch_id)
        )

        # distinct() partially aggregates before the shuffle, so heavy duplication cannot skew one task.
        new_rows = with_day.distinct().join(
            seen_rows.select(self.id_column), self.id_column, "left_anti"
        )
        with_batch_id = new_rows.withColumn("batch", lit(batch_id)).hint(
            "rebalance", "day"
        )
        self._replace_partitions(with_batch_id, "day", "batch")
        return self.of_days(spark, days).where(col("batch") == batch_id).drop("batch")


@dataclass(frozen=True)
class MergedTable(_Table):
    """A table partitioned by ``partition``. Each micro-batch rewrites only the affected partitions."""

    partition: str = "day"

    def update(
        self,
        changes: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``changes`` with ``merge(existing_rows, changes)``.

        The result is first written to a staging directory with a batch id marker. A replayed batch
        finds the marker and only republishes the staged rows, so changes are never merged twice.
        """
        spark = changes.sparkSession
        staging_path = files.join_path(self.folder, f"{self.name}.pending")
        marker_path = files.join_path(staging_path, f"_batch_{batch_id}")
        if not files.exists(spark, marker_path):
            partition_values = [
                value
                for (value,) in changes.select(self.partition).distinct().collect()
            ]
            merged = merge(
                self._partitions(spark, self.partition, partition_values), changes
            )
            merged.hint("rebalance", self.partition).write.mode("overwrite").parquet(
                staging_path
            )
            files.write_bytes(spark, marker_path, b"")
        self.replace(spark.read.schema(self.schema).parquet(staging_path))

    def replace(self, df: DataFrame) -> None:
        """Idempotently overwrite the partitions present in ``df``."""
        self._replace_partitions(df, self.partition)
