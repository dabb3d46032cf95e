"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM. Parsers return null for
text they cannot read instead of raising, which keeps ANSI mode on for
everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Strict numeric and date-time shapes.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SLASH_DATE_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space in the Unicode sense.

    ``trim`` only removes spaces; this also removes tabs, CR, LF and no-break
    spaces. The trailing run is only tried where it begins, so that long runs
    inside a text cost no more than their length.
    """
    return F.regexp_replace(_col(c), r"(?U)^[\s\p{Z}]+|(?<![\s\p{Z}])[\s\p{Z}]+\z", "")


def trimmed_or_null(c: ColumnOrName) -> Column:
    """Trimmed text, with empty text turned into null."""
    t = strip_ws(c)
    return F.when(t != "", t)


def clean_number(c: ColumnOrName) -> Column:
    """Text such as ``"1,234.0"`` as a double: separators removed, null if unreadable."""
    t = F.regexp_replace(strip_ws(c), ",", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def strict_decimal(c: ColumnOrName) -> Column:
    """A trimmed decimal number (sign, digits, optional fraction) as a double.

    Anything else, such as ``45s``, ``NaN``, ``*`` or ``M``, gives null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def strict_int(c: ColumnOrName) -> Column:
    """A trimmed integer within the 32-bit range (leading zeros allowed), else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def strict_long(c: ColumnOrName) -> Column:
    """A trimmed integer within the 64-bit range, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_timestamp(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; null when it is not a real time.

    Built from the parts of the text, so the result does not depend on the
    session time zone.
    """
    t = _col(c)
    ok = t.rlike(TIMESTAMP_TEXT)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    valid = ok & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), hour, minute, second.cast("decimal(16,6)")
        ),
    )


def parse_slash_date(c: ColumnOrName) -> Column:
    """A trimmed ``yyyy/MM/dd`` text with two-digit month and day as a DATE, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(SLASH_DATE_TEXT), F.try_to_date(t, "yyyy/MM/dd"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """A ``yyyy-MM-dd`` text as a DATE, else null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def iso_year(d: ColumnOrName) -> Column:
    """ISO-8601 week-numbering year of a date (2019-12-30 gives 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO-8601 week number of a date, 1 to 53."""
    return F.weekofyear(_col(d)).cast("int")


def url_file_name(c: ColumnOrName) -> Column:
    """The text after the last ``/`` of a URL or path."""
    return F.substring_index(_col(c), "/", -1)


def swap_extension(c: ColumnOrName, old: str = ".json", new: str = ".csv") -> Column:
    """Replace a final extension, leaving the same text elsewhere in the path alone."""
    return F.regexp_replace(_col(c), _escape(old) + "$", new)


def brand(model: ColumnOrName) -> Column:
    """Text before the first space of a model name; ``unknown`` without a space or model."""
    m = _col(model)
    return F.when(m.contains(" "), F.substring_index(m, " ", 1)).otherwise(F.lit("unknown"))


def hash_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the non-null values joined by ``_`` (nulls skipped)."""
    return F.sha2(F.concat_ws("_", *[_col(c) for c in cols]), 256)


def file_date(name: ColumnOrName) -> Column:
    """The first ``yyyy-MM-dd`` found in a file name, as a DATE; null when there is none."""
    found = F.regexp_extract(_col(name), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def age(birth_year: ColumnOrName, as_of_year: int) -> Column:
    """Age in whole years: ``as_of_year`` minus the birth year."""
    return (F.lit(as_of_year) - _col(birth_year)).cast("int")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
