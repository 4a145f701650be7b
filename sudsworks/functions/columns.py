"""Column helpers used across the jobs.

Everything here returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation. The one exception is Unicode
normalisation (NFC), which Spark SQL does not offer; it is an Arrow-batched
pandas UDF and callers apply it to distinct names only, never per receipt line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The POS writes times like "3/7/25 9:05 PM". "h:m" also accepts a one-digit minute.
POS_TIME_FORMAT = "M/d/yy h:m a"


def fail_unless(ok: Column, value: Column, message: str) -> Column:
    """Return ``value`` where ``ok`` holds, else raise ``message`` when the row is computed.

    Used for strict loads: the check lives in the column itself, so any job that
    reads the column fails on a bad row, and no job reads a bad value silently.
    """
    return F.when(ok, value).otherwise(F.raise_error(F.lit(message)))


def parse_pos_time(text: Column, strict: bool = True) -> Column:
    """Parse POS sale time text as ``timestamp_ntz``.

    A two-digit year below 70 means 20YY and any other means 19YY. Spark reads
    every two-digit year as 20YY, so years from 70 on are moved back a century.
    With ``strict`` an unreadable non-null text raises; otherwise it gives NULL.
    Parsing is slow, so the text is parsed once to see whether it is readable and once for its value.
    """
    readable = F.try_to_timestamp(text, F.lit(POS_TIME_FORMAT)).isNotNull()
    # the value itself is read without a time zone: shops' clocks show hours that a zone may skip
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    value = F.to_timestamp_ntz(text, F.lit(POS_TIME_FORMAT)) - F.make_ym_interval(F.when(year >= "70", 100).otherwise(0))
    if not strict:
        return F.when(readable, value)
    return F.when(readable, value).when(text.isNotNull(), F.raise_error(F.lit("unreadable receipt time")))


def parse_money(text: Column, strict: bool = True, what: str = "amount") -> Column:
    """Parse a money text such as ``-65.00`` as ``decimal(18,2)``.

    With ``strict`` an unreadable non-null text raises; otherwise it gives NULL.
    """
    value = text.try_cast("decimal(18,2)")
    if not strict:
        return value
    return fail_unless(text.isNull() | value.isNotNull(), value, f"unreadable {what}")


def title_case(name: Column) -> Column:
    """Lower-case, then upper-case the first letter of every word.

    A word starts at the beginning and after any character that is neither a
    letter nor a combining mark, so ``MARY-ANN O'NEAL`` becomes ``Mary-Ann O'Neal``.
    Spaces and the Unicode form are kept. ``initcap`` only splits on spaces.
    """
    pieces = F.split(F.lower(name), r"(?<=[^\p{L}\p{M}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.left(p, F.lit(1))), F.substr(p, F.lit(2))))
    return F.array_join(capped, "")


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalise_name(name: Column) -> Column:
    """NFC form, lower-cased, trimmed of spaces, inner runs of spaces made one."""
    return F.regexp_replace(F.trim(F.lower(_nfc(name))), " {2,}", " ")


def normalise_phone(phone: Column) -> Column:
    """Digits only; a leading country code ``63`` becomes the trunk prefix ``0``."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.regexp_replace(digits, "^63", "0")


def count_distinct_with_null(c: Column) -> Column:
    """Distinct values of ``c`` with NULL counted as one more value.

    ``countDistinct`` skips NULL; walk-in receipts (no name) count as one customer.
    """
    return (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint")


def sum_or_zero(c: Column, dtype: str | None = None) -> Column:
    """Sum that gives 0, not NULL, over no rows or only NULLs."""
    s = F.sum(c)
    if dtype:
        s = s.cast(dtype)
    return F.coalesce(s, F.lit(0).cast(dtype) if dtype else F.lit(0))


def round_half_even(x: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals (``round`` rounds half up)."""
    scale = 10 ** places
    return F.rint(x * F.lit(float(scale))) / F.lit(float(scale))


def month_of(ts: Column) -> Column:
    """First day of the month of a date or ``timestamp_ntz`` as a ``DATE``.

    ``trunc`` works on dates and keeps the value zone-free, unlike ``date_trunc``.
    """
    return F.trunc(F.to_date(ts), "month")
