"""Column expressions shared by the jobs. Each returns a ``Column``."""

from dailyseries.functions.dates import (
    day_first_date,
    iso_date,
    iso_date_or_midnight,
    iso_week,
    iso_week_year,
)
from dailyseries.functions.numbers import (
    decimal_number,
    integer_number,
    is_decimal_text,
    is_integer_text,
    nan_to_null,
)
from dailyseries.functions.rounding import round_half_even
from dailyseries.functions.labels import (
    change_parts,
    move_label,
    rain_class,
)

__all__ = [
    "day_first_date",
    "iso_date",
    "iso_date_or_midnight",
    "iso_week",
    "iso_week_year",
    "decimal_number",
    "integer_number",
    "is_decimal_text",
    "is_integer_text",
    "nan_to_null",
    "round_half_even",
    "change_parts",
    "move_label",
    "rain_class",
]
