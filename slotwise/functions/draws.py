"""Deterministic pseudorandom values derived by hashing a seed and row IDs.

Unlike ``rand()``, the results are stable across task retries and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, conv, count, lit, md5, substring, xxhash64


def digest(*parts: Column | str | int) -> Column:
    """Return the MD5 hex digest of colon-joined columns and literals, as a random sort key."""
    return md5(concat_ws(":", *[lit(part).cast("string") for part in parts]))


def uniform(*parts: Column | str | int) -> Column:
    """Return a uniform value in ``[0, 1)`` that is non-decreasing in ``digest(*parts)``."""
    return conv(substring(digest(*parts), 1, 8), 16, 10).cast("long") / float(2**32)


def checksum(*columns: str) -> Column:
    """Aggregate: compute an order-independent checksum to detect added, removed or changed rows."""
    return concat_ws(":", count("*"), F.sum(xxhash64(*columns).cast("decimal(38, 0)")))
