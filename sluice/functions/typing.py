"""Typing raw API text into bronze values, with the rule each invalid value breaks.

For every bronze column :func:`typed_column` returns the typed value and a failure rule
(NULL when the value types correctly). NULL input is never a failure. Rules, in the order a
value is checked against them:

* ``not_integer``  - integer fields that are not base-10 digits with an optional sign ('' too)
* ``out_of_range`` - integers too large for their column (32 or 64 bits), coordinates too
  large for decimal(10,7)
* ``bad_time``     - times not of the form YYYY-MM-DDTHH:MM:SS[.fraction], or not a real time
* ``bad_number``   - latitude or longitude that is not a decimal number
* ``too_long``     - text longer than its bronze length limit, counted in code points
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice import schemas as S

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

RULES = ["not_integer", "out_of_range", "bad_time", "bad_number", "too_long"]


def _integer(src: Column, lo: int, hi: int, out_type: str) -> tuple[Column, Column]:
    as_dec = src.try_cast("decimal(38,0)")
    rule = (
        F.when(src.isNull(), F.lit(None))
        .when(~src.rlike(INTEGER_PATTERN), F.lit("not_integer"))
        .when(as_dec.isNull() | (as_dec < F.lit(lo)) | (as_dec > F.lit(hi)), F.lit("out_of_range"))
    )
    value = F.when(rule.isNull(), as_dec.cast(out_type))
    return value, rule


def _time(src: Column) -> tuple[Column, Column]:
    parsed = src.try_cast("timestamp_ntz")
    rule = F.when(src.isNull(), F.lit(None)).when(
        ~src.rlike(TIME_PATTERN) | parsed.isNull(), F.lit("bad_time")
    )
    return F.when(rule.isNull(), parsed), rule


def _coord(src: Column) -> tuple[Column, Column]:
    # The value passes through a 32-bit float before it is rounded to 7 decimals.
    as_float = src.try_cast("float")
    as_dec = as_float.try_cast("decimal(10,7)")
    rule = (
        F.when(src.isNull(), F.lit(None))
        .when(~src.rlike(NUMBER_PATTERN) | as_float.isNull(), F.lit("bad_number"))
        .when(as_dec.isNull(), F.lit("out_of_range"))
    )
    return F.when(rule.isNull(), as_dec), rule


def _text(src: Column, limit: int | None) -> tuple[Column, Column]:
    if limit is None:
        return src, F.lit(None).cast("string")
    rule = F.when(F.length(src) > F.lit(limit), F.lit("too_long"))
    return F.when(rule.isNull(), src), rule


def typed_column(src: Column, kind: str, limit: int | None) -> tuple[Column, Column]:
    """(typed value, failure rule) for one raw text column."""
    if kind == S.INT32:
        return _integer(src, INT32_MIN, INT32_MAX, "int")
    if kind == S.INT32_AS_LONG:
        return _integer(src, INT32_MIN, INT32_MAX, "bigint")
    if kind == S.INT64:
        return _integer(src, INT64_MIN, INT64_MAX, "bigint")
    if kind == S.TIME:
        return _time(src)
    if kind == S.COORD:
        return _coord(src)
    return _text(src, limit)
