"""Strict parsing of a single CSV line (RFC 4180).

Spark's CSV reader silently repairs malformed quoting and expects the same column order in all files. Neither suits
supplier files, so their lines are split by regex. All quantifiers are possessive, so matching takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is treated as null if it exactly matches one of these values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_OPEN_QUOTE_LINE_PATTERN = rf'\A(?:(?>{_FIELD_PATTERN}),)*+"(?:[^"]++|"")*+\z'
_YEAR_PATTERN = r"\A([0-9]{1,4})(?:\.0)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), raw_fields
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE_LINE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def normalize_nulls(text: Column) -> Column:
    """Replace ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_year(text: Column) -> Column:
    """Parse one to four digits as an integer, allowing the ``.0`` that spreadsheets add. Return null otherwise."""
    return F.regexp_extract(text, _YEAR_PATTERN, 1).try_cast("int")
