"""Numeric features from a business's loosely typed attribute map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    lit,
    map_contains_key,
    regexp_extract_all,
    when,
)

from starcast.functions.numeric import parse_number
from starcast.settings import FlagMode

# Attribute keys in the business export and the features derived from them.
PRICE_KEY = "RestaurantsPriceRange2"
DEFAULT_PRICE_RANGE = 2.0
SERVICE_KEYS = {
    "card_accepted": "BusinessAcceptsCreditCards",
    "takeout": "RestaurantsTakeOut",
    "reservations": "RestaurantsReservations",
    "delivery": "RestaurantsDelivery",
    "wheelchair_accessible": "WheelchairAccessible",
    "outdoor_seating": "OutdoorSeating",
    "has_tv": "HasTV",
}
MEAL_KEY = "GoodForMeal"
MEALS = ("breakfast", "lunch", "dinner", "brunch")

_DICT_ENTRY_PATTERN = r"'([A-Za-z0-9_-]+)': (True|False)"


def is_true_string(text: Column) -> Column:
    """Check whether the text is exactly "true", ignoring case. Whitespace is not trimmed."""
    return text.rlike(r"(?i)\Atrue\z")


def _flag(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def price_range(attributes: Column) -> Column:
    """Return the price range, or the default if it is missing or not numeric."""
    return coalesce(parse_number(attributes[PRICE_KEY]), lit(DEFAULT_PRICE_RANGE))


def service_flags(attributes: Column, mode: FlagMode = "value") -> dict[str, Column]:
    """Return a 1.0 / 0.0 column per service: whether its attribute is true or is present, depending on `mode`."""
    if mode == "value":
        return {
            name: _flag(is_true_string(attributes[key]))
            for name, key in SERVICE_KEYS.items()
        }
    if mode == "presence":
        return {
            name: _flag(map_contains_key(attributes, key))
            for name, key in SERVICE_KEYS.items()
        }
    raise ValueError(f"unknown flag mode: {mode!r}")


def meal_flags(attributes: Column) -> dict[str, Column]:
    """Return a 1.0 / 0.0 column per meal, read from the stringified dict in the meal attribute."""
    return {
        meal: _flag(attributes[MEAL_KEY].contains(f"'{meal}': True")) for meal in MEALS
    }


def parse_dict_entries(text: Column) -> Column:
    """Parse the `'name': True` and `'name': False` entries of a stringified dict into (name, word) structs."""
    pattern = lit(_DICT_ENTRY_PATTERN)
    return arrays_zip(
        regexp_extract_all(text, pattern, 1).alias("name"),
        regexp_extract_all(text, pattern, 2).alias("word"),
    )
