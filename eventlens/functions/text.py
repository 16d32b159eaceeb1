"""String expressions: splitting, strict number checks, masking, matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally negative run of ASCII digits.
INTEGER_PATTERN = r"-?[0-9]+"

# E-mail address: a local part of letters, digits, '_' and '-', optionally
# followed by dot-separated groups that may also hold '+', then '@' and a
# domain of dot-separated groups ending in a dot and at least two letters.
# Possessive groups and the limit of 126 domain labels (the most that a domain
# name can have) keep the matcher's stack small on texts of any length.
EMAIL_PATTERN = r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_+-]++)*+@((?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,})"

# Mainland China mobile numbers: prefixes 13x, 145, 147, 149, 15x (x not 4),
# 18x and 170, 171, 173, 175, 176, 177, 178, followed by eight digits.
MOBILE_PATTERN = r"(13[0-9]|14[579]|15[0-35-9]|18[0-9]|17[0135678])[0-9]{8}"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (Java regex)."""
    return col.rlike(f"^(?:{pattern})\\z")


def strict_long(col: Column) -> Column:
    """The text as a bigint when it is exactly an integer in range, else null."""
    return F.when(full_match(col, INTEGER_PATTERN), col.try_cast("bigint"))


def strict_int(col: Column) -> Column:
    """The text as an int when it is exactly an integer in range, else null."""
    return F.when(full_match(col, INTEGER_PATTERN), col.try_cast("int"))


def tokens(col: Column, sep: str) -> Column:
    """Split on a regular expression, keeping empty pieces."""
    return F.split(col, sep, -1)


def field(col: Column, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) piece of a split, null when absent."""
    return F.get(F.split(col, sep, -1), i)


def words(col: Column) -> Column:
    """Non-empty pieces between spaces, line feeds and carriage returns."""
    return F.filter(F.split(col, "[ \n\r]+", -1), lambda w: F.length(w) > 0)


def mask_emails(col: Column) -> Column:
    """Replace each e-mail address's local part by ``*****``, keeping the domain."""
    return F.when(F.contains(col, F.lit("@")), F.regexp_replace(col, F.lit(EMAIL_PATTERN), F.lit("*****@$1"))).otherwise(col)


def flag_mobile_numbers(col: Column) -> Column:
    """True when the last 11 characters form a mobile number."""
    return F.coalesce(full_match(F.right(col, F.lit(11)), MOBILE_PATTERN), F.lit(False))


def extract_matches(col: Column, pattern: str) -> tuple[Column, Column]:
    """The first match of ``pattern`` (empty when none) and all matches."""
    return F.regexp_extract(col, pattern, 0), F.regexp_extract_all(col, F.lit(pattern), F.lit(0))


def percent_half_even(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a percentage text with two decimals.

    Rounds the exact ratio half to even in integer arithmetic, so the text
    never depends on floating-point error. Inputs are non-negative counts.
    """
    scaled = numerator.cast("long") * F.lit(10000)
    rest = F.pmod(scaled, denominator)
    q = ((scaled - rest) / denominator).cast("long")
    up = (rest * 2 > denominator) | ((rest * 2 == denominator) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.concat(F.floor(rounded / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad(F.pmod(rounded, F.lit(100)).cast("string"), 2, "0"), F.lit("%"))
