"""Parse and deduplicate raw JSON lines into restaurant, review and user tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    max_by,
    schema_of_variant,
    size,
    transform,
    when,
)

from slotwise.functions.nested import let
from slotwise.functions.restaurant import canonical_city, is_restaurant, strip
from slotwise.operators.reshape import union_all
from slotwise.operators.skew import lookup_join
from slotwise.sources.delivery import (
    BUSINESS_FILE,
    REVIEW_FILE,
    SOURCE_FILES,
    USER_FILE,
    SourceFile,
)
from slotwise.sources.schemas import SCHEMAS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _extract_string_id(line: Column, field: str) -> Column:
    """Return the id if the line is exactly one JSON object with a string id, otherwise null.

    Spark's reader ignores trailing text and coerces numbers to strings. Parsing the line as
    the first of two array elements, with the id as a variant, detects both cases.
    """
    wrapped = concat(lit("["), line, lit(",{}]"))
    elements = from_json(
        wrapped, f"array<struct<{field}: variant>>", _STRICT_JSON_OPTIONS
    )
    ids = transform(
        elements,
        lambda element: when(
            schema_of_variant(element[field]) == "STRING", element[field].cast("string")
        ),
    )
    return let(ids, lambda parsed_ids: when(size(parsed_ids) == 2, parsed_ids[0]))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``record_id`` and a struct column named after its table.

    Malformed lines get a null id and keep their ``raw_line`` so they can be quarantined.
    """
    line = col("raw_line")
    is_from_file = col("source_file").eqNullSafe
    ids = [
        when(is_from_file(file.name), _extract_string_id(line, file.id_field))
        for file in SOURCE_FILES
    ]
    records = {
        file.table: when(is_from_file(file.name), from_json(line, SCHEMAS[file.table]))
        for file in SOURCE_FILES
    }
    parsed = lines.withColumns({"record_id": coalesce(*ids), **records})
    return parsed.withColumn("raw_line", when(col("record_id").isNull(), line))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that could not be parsed into a record with a valid id."""
    return parsed.where(col("record_id").isNull()).select(
        "line_id", "source_file", "raw_line"
    )


def _latest_records(parsed: DataFrame, file: SourceFile) -> DataFrame:
    valid = parsed.where(
        (col("source_file") == file.name) & col("record_id").isNotNull()
    )
    latest = valid.groupBy("record_id").agg(
        max_by(file.table, "line_id").alias("record")
    )
    return latest.select("record.*")


def extract_businesses(parsed: DataFrame) -> DataFrame:
    """Return the businesses whose latest version is a restaurant, with normalized city names."""
    restaurants = _latest_records(parsed, BUSINESS_FILE).where(
        is_restaurant(col("categories"))
    )
    return restaurants.withColumn("city", canonical_city(strip(col("city"))))


def extract_reviews(parsed: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the reviews whose latest version references one of ``businesses``."""
    reviews = _latest_records(parsed, REVIEW_FILE)
    raw_join_keys = parsed.select(f"{REVIEW_FILE.table}.business_id")
    business_ids = businesses.select("business_id")
    matched = lookup_join(
        reviews, business_ids, ["business_id"], "left_semi", census=raw_join_keys
    )
    return matched.select(*reviews.columns)


def extract_users(parsed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the latest version of each user who wrote one of ``reviews``."""
    reviewers = reviews.select("user_id").distinct()
    return _latest_records(parsed, USER_FILE).join(reviewers, "user_id", "left_semi")


def line_outcomes(
    parsed: DataFrame, output_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Label each line with its ingestion outcome, given the output tables keyed by name."""
    record_key = ["source_file", "record_id"]
    lines = parsed.select("line_id", *record_key)
    latest = lines.groupBy(*record_key).agg(F.max("line_id").alias("latest_line"))
    kept_ids = union_all(
        output_tables[file.table].select(
            lit(file.name).alias("source_file"),
            col(file.id_field).alias("record_id"),
            (col("city") if file is BUSINESS_FILE else lit(None)).alias("city"),
            lit(True).alias("is_kept"),
        )
        for file in SOURCE_FILES
    )
    outcome = (
        when(col("record_id").isNull(), "malformed")
        .when(col("line_id") < col("latest_line"), "superseded")
        .when(col("is_kept"), "kept")
        .otherwise("out_of_scope")
    )
    return lookup_join(
        lines, latest.join(kept_ids, record_key, "left"), record_key
    ).select(
        "line_id",
        *record_key,
        outcome.alias("outcome"),
        when(outcome == "kept", col("city")).alias("city"),
    )
