"""Postcode text functions: cleaning, validation, normalisation and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, including tabs and no-break spaces (Java regex syntax).
WHITESPACE = r"(?U)[\s\u00A0\u2007\u202F\uFEFF]"

# The same characters one by one: removing them from short texts is several times faster than matching a pattern.
_SPACES = "\t\n\x0b\f\r \x85\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000\ufeff"

# Outward code (AA9A, A9A, A9, A99, AA9, AA99; A = letter, 9 = digit), then the
# inward code 9AA, with no space.
VALID_POSTCODE = r"^([A-Z]{2}[0-9][A-Z]|[A-Z][0-9][A-Z]|[A-Z][0-9]|[A-Z][0-9]{2}|[A-Z]{2}[0-9]|[A-Z]{2}[0-9]{2})[0-9][A-Z]{2}$"

# Postcode areas that the converter does not serve (Northern Ireland).
EXCLUDED_PREFIXES = ("BT",)


def clean_postcode(c: Column) -> Column:
    """Remove all white space and upper-case."""
    return F.upper(F.translate(c, _SPACES, ""))


def normalise_postcode(c: Column) -> Column:
    """Cleaned text with one space before the last three characters."""
    s = clean_postcode(c)
    n = F.length(s)
    return F.when(n > 3, F.concat(s.substr(F.lit(1), n - 3), F.lit(" "), s.substr(n - 2, F.lit(3)))).otherwise(s)


def is_valid_postcode(clean: Column) -> Column:
    return F.coalesce(clean.rlike(VALID_POSTCODE), F.lit(False))


def is_excluded(clean: Column, prefixes=EXCLUDED_PREFIXES) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | clean.startswith(p)
    return cond


def screen_status(raw: Column, prefixes=EXCLUDED_PREFIXES) -> Column:
    """'missing', 'malformed', 'excluded' or 'valid' for raw typed text."""
    clean = clean_postcode(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(~is_valid_postcode(clean), F.lit("malformed"))
        .when(is_excluded(clean, prefixes), F.lit("excluded"))
        .otherwise(F.lit("valid"))
    )


def base36_key(clean: Column) -> Column:
    """Base-36 value (0-9, then A=10 .. Z=35) of cleaned alphanumeric text."""
    return F.conv(clean, 36, 10).cast("long")


def postcode_district(clean: Column) -> Column:
    """Outward code of a cleaned valid postcode (all but the last three characters)."""
    return clean.substr(F.lit(1), F.length(clean) - 3)
