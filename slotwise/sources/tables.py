"""Table I/O. The table ``name`` is stored as the Parquet file or directory ``name.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotwise.concurrency import run_concurrently
from slotwise.sources import files
from slotwise.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return files.join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, raising ``FileNotFoundError`` with the expected path if it is missing."""
    return spark.read.parquet(
        files.require_path(spark, table_path(folder, name), f"{name} table")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first."""
    path = files.require_path(spark, table_path(folder, name), f"{name} table")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_directory(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        path = files.join_path(folder, f"{{{name}.parquet}}")
    return reader.parquet(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite the table ``name`` in ``folder``, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, and read them back keyed by name."""
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def write_json_lines(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite the JSON Lines directory ``name.json``, and read it back."""
    path = files.join_path(folder, f"{name}.json")
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame of parameters or results, readable without Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
