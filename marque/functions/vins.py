"""Expressions for extracting vehicle identification number (VIN) sections and character n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four ASCII separators that Python also treats as whitespace.
_WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]{2,}"


def wmi(vin: Column | str) -> Column:
    """Extract the world manufacturer identifier (characters 1 to 3)."""
    return F.substring(vin, 1, 3)


def vehicle_attrs(vin: Column | str) -> Column:
    """Extract the vehicle attribute section (characters 4 to 10), excluding the plant code and serial number."""
    return F.substring(vin, 4, 7)


def section(vin: Column | str) -> Column:
    """Return the lowercased attribute section, the only part of a VIN used as classifier input."""
    return F.lower(vehicle_attrs(vin))


def char_ngrams(text: Column | str, min_n: int = 2, max_n: int = 2) -> Column:
    """Extract overlapping n-grams of ``min_n`` to ``max_n`` code points after collapsing repeated whitespace."""
    if not 1 <= min_n <= max_n:
        raise ValueError(f"Not a range of gram lengths: {min_n} to {max_n}")
    normalized = F.regexp_replace(text, _WHITE_SPACE_RUN, " ")
    ngrams = [
        F.regexp_extract_all(normalized, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in range(min_n, max_n + 1)
    ]
    return F.concat(*ngrams) if len(ngrams) > 1 else ngrams[0]
