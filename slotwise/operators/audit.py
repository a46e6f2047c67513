"""Schema and data quality checks for the input tables of the feature jobs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from slotwise.functions.calendar import parse_timestamp
from slotwise.operators.reshape import aggregate_rows


class TypeFamily(Enum):
    """A family of accepted column types. Time columns may also be strings."""

    TEXT = (StringType,)
    NUMBER = (NumericType,)
    TIME = (TimestampNTZType, TimestampType, DateType, StringType)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class TableRequirements:
    """A table's required columns and types. A valid row passes the checks on all of them."""

    table: str
    columns: Mapping[str, TypeFamily]
    may_be_null: tuple[str, ...] = ()

    def check_schema(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or raise if a column is missing or has the wrong type. Runs no job."""
        require_columns(df, self.columns, self.table)
        for name, family in self.columns.items():
            actual_type = df.schema[name].dataType
            if not isinstance(actual_type, family.value):
                raise TypeError(
                    f"{self.table}.{name} must be {family.name.lower()}, not {actual_type.simpleString()}"
                )
        return df

    def _is_missing(self, name: str) -> Column:
        return lit(False) if name in self.may_be_null else col(name).isNull()

    def _is_unreadable(self, name: str) -> Column:
        if self.columns[name] is not TypeFamily.TIME:
            return lit(False)
        return col(name).isNotNull() & parse_timestamp(col(name)).isNull()

    def _faults(self) -> dict[str, Column]:
        null_checks = {
            f"missing {name}": self._is_missing(name) for name in self.columns
        }
        return null_checks | {
            f"unreadable {name}": self._is_unreadable(name) for name in self.columns
        }

    def _is_faulty(self) -> Column:
        return reduce(lambda left, right: left | right, self._faults().values())

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every check."""
        return self.check_schema(df).where(~self._is_faulty())

    def invalid_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with the first failed check as ``reason``."""
        reasons = [
            when(condition, reason) for reason, condition in self._faults().items()
        ]
        invalid_df = self.check_schema(df).where(self._is_faulty())
        return invalid_df.withColumn("reason", coalesce(*reasons))

    def audit(self, df: DataFrame) -> DataFrame:
        """Count the nulls and unparseable dates of every required column in a single pass."""

        def build_metrics(name: str) -> dict:
            null_count = count_if(col(name).isNull())
            bad_date_count = count_if(self._is_unreadable(name))
            return {
                "table_name": self.table,
                "column_name": name,
                "row_count": count("*"),
                "null_count": null_count,
                "missing_pct": try_divide(100.0 * null_count, count("*")),
                "bad_date_count": bad_date_count,
                "passed": count_if(self._is_missing(name)) + bad_date_count == 0,
            }

        return aggregate_rows(self.check_schema(df), map(build_metrics, self.columns))


BUSINESSES = TableRequirements(
    "businesses",
    {
        "business_id": TypeFamily.TEXT,
        "city": TypeFamily.TEXT,
        "categories": TypeFamily.TEXT,
        "stars": TypeFamily.NUMBER,
        "review_count": TypeFamily.NUMBER,
    },
    may_be_null=("categories",),
)
REVIEWS = TableRequirements(
    "reviews",
    {
        "review_id": TypeFamily.TEXT,
        "user_id": TypeFamily.TEXT,
        "business_id": TypeFamily.TEXT,
        "stars": TypeFamily.NUMBER,
        "review_date": TypeFamily.TIME,
    },
)
USERS = TableRequirements(
    "site_users", {"user_id": TypeFamily.TEXT, "member_since": TypeFamily.TIME}
)


def interaction_requirements(time_column: str) -> TableRequirements:
    """Return the requirements for a table of user-restaurant interactions."""
    columns = {
        "user_id": TypeFamily.TEXT,
        "business_id": TypeFamily.TEXT,
        time_column: TypeFamily.TIME,
    }
    return TableRequirements("interactions", columns)
