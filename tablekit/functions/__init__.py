"""Column expressions: parsing, cleaning, date parts and keys."""

from tablekit.functions.columns import (
    age,
    brand,
    clean_number,
    file_date,
    hash_key,
    iso_week,
    iso_year,
    parse_iso_date,
    parse_slash_date,
    parse_timestamp,
    seconds_between,
    strict_decimal,
    strict_int,
    strict_long,
    strip_ws,
    swap_extension,
    trimmed_or_null,
    url_file_name,
)

__all__ = [
    "age",
    "brand",
    "clean_number",
    "file_date",
    "hash_key",
    "iso_week",
    "iso_year",
    "parse_iso_date",
    "parse_slash_date",
    "parse_timestamp",
    "seconds_between",
    "strict_decimal",
    "strict_int",
    "strict_long",
    "strip_ws",
    "swap_extension",
    "trimmed_or_null",
    "url_file_name",
]
