"""Cleaning rules applied to whole columns.

Every rule is a built-in column expression, so it runs inside whole-stage code
generation and is pushed, folded and pruned by the optimizer like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cap applied to expense amounts, and to parsed revenue amounts.
EXPENSE_CAP = 5000
REVENUE_CAP = 10000.0
# Score written for a review whose score arrived as the -100 sentinel.
SENTINEL_SCORE, REPAIRED_SCORE = -100, 100
# Comment stored for a review that has none.
DEFAULT_COMMENT = "No Comments"
# Tokens a CSV feed uses for NULL, besides the empty field.
CSV_NULL_TOKENS = ("\\N", "NULL", "")

_EDGE_SPACE = r"^\s+|\s+$"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A trailing phone extension: 'x' and one to five digits that end the text.
_EXTENSION = r"x(\d{1,5})\z"
_EXTENSION_SUFFIX = r"x\d{1,5}\z"
# One leading country prefix dropped from phone numbers.
_COUNTRY_PREFIX = r"^(001-|\+1-)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(*columns: str | Column) -> Column:
    """True when every listed column is non-NULL (NaN counts as present)."""
    return reduce(lambda a, b: a & b, [col(c).isNotNull() for c in columns])


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def null_tokens(c: str | Column, tokens=CSV_NULL_TOKENS) -> Column:
    """NULL where the text is one of the feed's NULL tokens."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def cap_value(c: str | Column, cap) -> Column:
    """Values above ``cap`` become ``cap``; NULL stays NULL; no lower bound."""
    c = col(c)
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)


def parse_amount(c: str | Column, cap: float = REVENUE_CAP, default: float = 0.0) -> Column:
    """Read an amount held as text.

    The trimmed text must be a plain decimal number (sign, point and exponent
    allowed) or ``NaN``. Not-a-number and values above ``cap`` become ``cap``;
    NULL or unreadable text (``n/a``, ``1,250.00``, ``-``) becomes ``default``.
    """
    text = strip_spaces(c)
    value = F.when(text.rlike(_DECIMAL_TEXT) | (text == F.lit("NaN")), text.try_cast("double"))
    return (F.when(value.isNull(), F.lit(default))
            .when(F.isnan(value) | (value > F.lit(cap)), F.lit(cap))
            .otherwise(value))


def whole_number(c: str | Column) -> Column:
    """Text read as a whole number, fractions rounded half away from zero; NULL if unreadable.

    ``'12'``, ``' 12.0'`` and ``'1.2e1'`` give 12 and ``'12.5'`` gives 13; text
    that is not a number, or does not fit 64 bits, gives NULL.
    """
    return col(c).try_cast("decimal(38,0)").try_cast("bigint")


def repair_sentinel(c: str | Column, bad=SENTINEL_SCORE, good=REPAIRED_SCORE) -> Column:
    """Replace exactly ``bad`` with ``good``; every other value is kept."""
    c = col(c)
    return F.when(c == F.lit(bad), F.lit(good)).otherwise(c)


def fill_default(c: str | Column, default: str = DEFAULT_COMMENT) -> Column:
    return F.coalesce(col(c), F.lit(default))


def iso_date(c: str | Column) -> Column:
    """A date from text that is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    c = col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def round_whole(c: str | Column) -> Column:
    """Round to the nearest whole number, halves away from zero."""
    return F.round(col(c), 0).cast("bigint")


def clean_phone(c: str | Column) -> Column:
    """Trim, drop a trailing extension, then drop one leading country prefix."""
    trimmed = strip_spaces(c)
    return F.regexp_replace(F.regexp_replace(trimmed, _EXTENSION_SUFFIX, ""), _COUNTRY_PREFIX, "")


def phone_extension(c: str | Column) -> Column:
    """Digits of a trailing ``x`` extension of the untrimmed text, else NULL."""
    return F.nullif(F.regexp_extract(col(c), _EXTENSION, 1), F.lit(""))


def fingerprints(columns: list[str]) -> tuple[Column, Column]:
    """The two halves of ``record_hash`` as numbers."""
    cols = [F.col(c) for c in sorted(columns)]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(mask, *cols), F.xxhash64(*reversed(cols), mask)


def record_hash(columns: list[str]) -> Column:
    """128-bit fingerprint of a raw row, independent of column order.

    Two native 64-bit xxHash values over the columns (in name order and in
    reverse) and a mask of which columns are NULL, so NULLs in different
    places never look alike. It is computed in generated code with no text
    serialisation. Rows are always compared on their columns as well; the
    fingerprint only narrows joins and partitions, so a collision costs a
    little extra work, never a wrong result.
    """
    return F.concat(*[F.lpad(F.hex(half), 16, "0") for half in fingerprints(columns)])


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
