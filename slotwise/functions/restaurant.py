"""Parsing and normalization of free-text business fields: city, categories and price level."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    btrim,
    coalesce,
    create_map,
    exists,
    greatest,
    length,
    lit,
    log,
    lower,
    nanvl,
    nullif,
    regexp_extract,
    split,
    struct,
    transform,
    try_element_at,
)

UNKNOWN_CITY = "Unknown"
OTHER_CUISINE = "Other"
# Maps known city aliases to their canonical names.
CITY_ALIASES = {
    "St. Louis": "Saint Louis",
    "St. Petersburg": "Saint Petersburg",
    "Phx": "Phoenix",
}
# Key of the price level in the attributes map.
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"

# Characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_RESTAURANT_CATEGORY = r"(?i)\Arestaurants\z"
_DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def strip(text: Column, characters: str = _WHITE_SPACE) -> Column:
    """Trim leading and trailing ``characters`` (Unicode whitespace by default)."""
    return btrim(text, lit(characters))


def clean_city(city: Column) -> Column:
    """Trim the city name, returning ``Unknown`` if it is null or blank."""
    return coalesce(nullif(strip(city), lit("")), lit(UNKNOWN_CITY))


def canonical_city(trimmed_city: Column) -> Column:
    """Replace known city aliases with their canonical names."""
    aliases = create_map(*[lit(name) for pair in CITY_ALIASES.items() for name in pair])
    return coalesce(try_element_at(aliases, trimmed_city), trimmed_city)


def _split_categories(categories: Column) -> Column:
    return transform(split(categories, ","), lambda entry: strip(entry))


def is_restaurant(categories: Column) -> Column:
    """Check whether the comma-separated categories include ``restaurants`` (case-insensitive)."""
    return exists(
        _split_categories(categories), lambda entry: entry.rlike(_RESTAURANT_CATEGORY)
    )


def specific_categories(categories: Column) -> Column:
    """Return the trimmed categories, excluding empty entries and ``restaurants``."""
    return F.filter(
        _split_categories(categories),
        lambda entry: (entry != "") & ~entry.rlike(_RESTAURANT_CATEGORY),
    )


def main_cuisine(categories: Column) -> Column:
    """Return the longest category as a proxy for the most specific, or ``Other`` if there is none.

    Ties are broken by lowercased text in descending order, then by earliest position.
    """
    candidates = transform(
        specific_categories(categories),
        lambda entry, index: struct(
            length(entry), lower(entry), -index, entry.alias("text")
        ),
    )
    return coalesce(array_max(candidates)["text"], lit(OTHER_CUISINE))


def parse_price_level(attributes: Column) -> Column:
    """Unquote the price level and truncate it to a whole number; null if not a finite number."""
    text = strip(
        strip(strip(try_element_at(attributes, lit(PRICE_ATTRIBUTE))), "'"), '"'
    )
    number = regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double")
    return nanvl(number - number % 1.0, lit(None).cast("double"))


def log1p_count(count: Column) -> Column:
    """Return ``ln(1 + count)``, treating null, unparseable or negative counts as 0."""
    return log(1.0 + greatest(count.try_cast("double"), lit(0.0)))
