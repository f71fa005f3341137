"""Column expressions for parsing and cleaning raw text fields.

All are built from Spark SQL functions, so they run inside whole-stage code
generation with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its comma: a double-quoted string (doubled quotes inside) or an unquoted run without
# commas.  Possessive quantifiers let the quoted part have any length.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'
# A plain or scientific-notation decimal number.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def csv_fields(line: str | Column) -> Column:
    """Split one CSV line into its fields, honouring quotes; quotes are removed and doubled
    quotes undone.  A leading byte-order mark is dropped."""
    text = F.concat(F.lit(","), F.regexp_replace(_c(line), "^\ufeff", ""))
    raw = F.regexp_extract_all(text, F.lit(CSV_FIELD), 1)
    return F.transform(raw, unquote)


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undo doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def is_number(text: Column) -> Column:
    """True for a plain or scientific decimal number."""
    return text.rlike(NUMBER)


def concat_text(cols: Sequence[str | Column], sep: str = " ") -> Column:
    """Join text columns with a separator, skipping NULLs."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def split_field(col: str | Column, sep: str, index: int) -> Column:
    """The 1-based ``index``-th part of a delimited text ('' when absent)."""
    return F.split_part(_c(col), F.lit(sep), F.lit(index))


def count_parts(col: str | Column, sep_regex: str) -> Column:
    """Number of delimited parts of a text."""
    return F.size(F.split(_c(col), sep_regex))


def normalize_space(col: str | Column) -> Column:
    """Trim and collapse runs of white space to one space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def parse_amount(col: str | Column, to: str = "bigint") -> Column:
    """'217,786,000' -> 217786000; NULL when anything but digits remains after removing commas."""
    digits = F.replace(_c(col), F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast(to))


def strip_leading_zeros(col: str | Column) -> Column:
    """'0002058' -> 2058 as a number."""
    return _c(col).try_cast("bigint")


def clean_label(col: str | Column, sentinels: Sequence[str] = (), literal_tags: Sequence[str] = (),
                cut_at: str | None = None) -> Column:
    """Sentinels become NULL; literal tags are removed; text is cut before ``cut_at``; trimmed;
    an empty result is NULL."""
    c = _c(col)
    for tag in literal_tags:
        c = F.replace(c, F.lit(tag), F.lit(""))
    if cut_at is not None:
        c = F.split_part(c, F.lit(cut_at), F.lit(1))
    c = F.trim(c)
    out = F.when(c == "", None).otherwise(c)
    if sentinels:
        out = F.when(out.isin(list(sentinels)), None).otherwise(out)
    return out


def flag_when(predicate: Column, yes=1, no=0) -> Column:
    """Indicator: ``yes`` where the predicate holds, ``no`` otherwise (NULL counts as no)."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))


def parse_timestamp(col: str | Column, formats: Sequence[str]) -> Column:
    """First format that parses wins; ordinal suffixes ('1st', '22nd') are stripped first."""
    text = F.regexp_replace(_c(col), r"(\d+)(st|nd|rd|th)\b", "$1")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def parse_date_prefix(col: str | Column) -> Column:
    """The 'YYYY-MM-DD' date at the start of a text, NULL if absent or not a date."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def from_epoch(col: str | Column, unit: str = "s") -> Column:
    """Epoch seconds ('s') or milliseconds ('ms') to a timestamp."""
    if unit == "s":
        return F.timestamp_seconds(_c(col))
    if unit == "ms":
        return F.timestamp_millis(_c(col))
    raise ValueError("unit must be 's' or 'ms'")


def date_parts(col: str | Column) -> list[Column]:
    """Year, month, day, weekday (Monday = 0) and second of a timestamp."""
    c = _c(col)
    return [F.year(c).alias("year"), F.month(c).alias("month"), F.dayofmonth(c).alias("day"),
            F.weekday(c).alias("weekday"), F.second(c).alias("second")]


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either is NULL."""
    return F.try_divide(_c(num), _c(den))


def extract_title_year(col: str | Column) -> Column:
    """Struct (name, year, century) from 'Title (1999)': the year is the final four-digit group in
    parentheses; the name drops it; century is '19xx'.  Titles without one keep their name and NULLs."""
    c = _c(col)
    y = F.regexp_extract(c, r"\((\d{4})\)\z", 1)
    year = F.when(y != "", y.cast("int"))
    name = F.when(year.isNotNull(), F.regexp_replace(c, r" ?\(\d{4}\)\z", "")).otherwise(c)
    century = F.when(year.isNotNull(), F.concat(F.substring(y, 1, 2), F.lit("xx")))
    return F.struct(name.alias("name"), year.alias("year"), century.alias("century"))


def derive_numeric(df, exprs: dict[str, Column]):
    """Add derived numeric columns (ratios, differences, rounding) in one projection."""
    return df.withColumns(exprs)


MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def utc_hour(epoch_ms: str | Column) -> Column:
    """Hour of day (0..23) in UTC of an epoch-millisecond value, whatever the session time zone."""
    return F.pmod(F.floor(_c(epoch_ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(epoch_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_c(epoch_ms) / MS_PER_DAY).cast("int"))
