"""Text expressions for feed and archive lines.

All of them are built-in Spark column expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed value is a number when, once spaces and tabs around it are removed, it is
# an optional sign, digits with an optional decimal point and fraction, and an
# optional exponent; or the word NaN.
NUMBER_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)\z"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` alone keeps tabs)."""
    return F.btrim(col, F.lit(" \t"))


def comma_fields(col: Column) -> Column:
    """Split at every comma, no quoting; trailing empty fields are kept."""
    return F.split(col, ",", -1)


def is_number(text: Column) -> Column:
    """True when ``text`` (already stripped) follows the feed number grammar."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def lenient_number(text: Column, default: float = 0.0) -> Column:
    """Parse a feed value: the number it spells, or ``default`` when it is not one."""
    stripped = strip_blanks(text)
    return F.when(is_number(stripped), stripped.try_cast("double")).otherwise(F.lit(default))


def _without_trailing_zeros(text: Column) -> Column:
    trimmed = F.regexp_replace(text, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def plain_decimal(col: Column) -> Column:
    """Render a double in plain decimal notation with no exponent.

    Spark prints doubles with the shortest digits that read back to the same
    value, switching to ``d.dddE±n`` outside [1e-3, 1e7).  Those digits are
    re-read as an exact decimal of a scale that holds them (integers from 1e20,
    18 fraction digits from 1e7, 38 below 1e-3), so 5.47457001E8 becomes
    547457001.0 and 1.0E-5 becomes 0.00001; beyond that range the digits are
    padded with zeros.  At least one fraction digit is kept; NaN stays NaN.
    The expression is kept small so it compiles to fast code.
    """
    s = col.cast("string")
    a = F.abs(col)
    exp = F.substring_index(s, "E", -1).cast("int")
    digits = F.regexp_replace(F.substring_index(s, "E", 1), r"[-.]", "")
    sign = F.when(col < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(~s.contains("E"), s)
            .when(a >= 1e38, F.concat(sign, F.rpad(digits, exp + F.lit(1), "0"), F.lit(".0")))
            .when(a >= 1e20, F.concat(s.try_cast("decimal(38,0)").cast("string"), F.lit(".0")))
            .when(a >= 1e7, _without_trailing_zeros(s.try_cast("decimal(38,18)").cast("string")))
            .when(a >= 1e-21, _without_trailing_zeros(s.try_cast("decimal(38,38)").cast("string")))
            .otherwise(F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.lit(-1) - exp),
                                F.regexp_replace(digits, "0+$", ""))))
