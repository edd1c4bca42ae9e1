"""Text normalisation expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: ASCII whitespace, the separators
# U+001C..U+001F, NEL, no-break space and the Unicode space separators.
WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LEADING_TRAILING_WS = rf"^{WS}+|{WS}+$"
# A decimal number with an integral value: optional sign, digits, optional zero fraction.
_INTEGRAL_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"

MISSING_LABEL = "<NA>"


def strip_ws(c: Column) -> Column:
    """Trim Unicode whitespace at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, _LEADING_TRAILING_WS, "")


def is_blank(c: Column) -> Column:
    """True for NULL or whitespace-only text."""
    return c.isNull() | (strip_ws(c) == "")


def normalize_key(c: Column) -> Column:
    """Make ``7``, ``7.0`` and `` 7 `` one lookup key.

    A value that, trimmed, is an integral decimal number becomes that integer in
    plain decimal (no sign for zero); any other value becomes its trimmed text.
    NULL stays NULL. Works on text, so it is exact for any number of digits.
    """
    s = strip_ws(c.cast("string"))
    digits = F.regexp_replace(F.regexp_extract(s, r"^[+-]?([0-9]+)", 1), r"^0+(?=[0-9])", "")
    negative = s.startswith("-") & (digits != "0")
    integral = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s.rlike(_INTEGRAL_NUMBER), integral).otherwise(s)


def key_text(value) -> str | None:
    """``normalize_key`` for one Python value (for filter values given by a caller)."""
    if value is None:
        return None
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    text = str(value).strip()
    m = re.fullmatch(r"([+-]?)([0-9]+)(\.0*)?", text)
    if not m:
        return text
    digits = m.group(2).lstrip("0") or "0"
    return ("-" if m.group(1) == "-" and digits != "0" else "") + digits


def key_as_long(c: Column) -> Column:
    """The integer value of a normalised key, or NULL when it is not an integer."""
    k = normalize_key(c)
    return F.when(k.rlike(r"^-?[0-9]+$"), k.try_cast("long"))


def normalize_label(c: Column) -> Column:
    """Lower-case, delete all but letters, digits and whitespace, collapse whitespace, trim."""
    lowered = F.lower(c.cast("string"))
    kept = F.regexp_replace(lowered, r"[^\p{L}\p{N}\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", "")
    collapsed = F.regexp_replace(kept, f"{WS}+", " ")
    return strip_ws(collapsed)


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even and scale back, as pandas' ``Series.round`` does."""
    scale = 10.0**digits
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even; 0 when ``whole`` is 0."""
    return F.coalesce(round_half_even(F.try_divide(part * F.lit(100.0), whole), digits), F.lit(0.0))


def or_missing(c: Column) -> Column:
    """Text form of a value with NULL shown as ``<NA>``."""
    return F.coalesce(c.cast("string"), F.lit(MISSING_LABEL))


_SCIENTIFIC = r"^(-?)([0-9])(?:\.([0-9]+))?E(-?[0-9]+)$"


def float_text(c: Column) -> Column:
    """A double as shortest decimal text laid out like Python's ``repr``.

    Plain notation from 1e-4 up to 1e16 (``9999.0``, ``-15.0``, ``10000000.0``,
    ``0.0005``), scientific outside it (``1e-05``, ``1.5e+16``); ``nan`` and
    ``inf``. The digits are Spark's shortest round-trip digits.
    """
    s = c.cast("double").cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).try_cast("int")
    raw = F.concat(F.regexp_extract(s, _SCIENTIFIC, 2), F.regexp_extract(s, _SCIENTIFIC, 3))
    digits = F.when(F.regexp_replace(raw, "0+$", "") == "", F.lit("0")).otherwise(F.regexp_replace(raw, "0+$", ""))
    n = F.length(digits)
    int_part = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(F.substring(digits, 1, exp + 1))
    frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(F.substring(digits, exp + 2, 400))
    positive_plain = F.concat(int_part, F.lit("."), frac_part)
    negative_plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rest = F.substring(digits, 2, 400)
    mantissa = F.when(rest == "", F.substring(digits, 1, 1)).otherwise(F.concat(F.substring(digits, 1, 1), F.lit("."), rest))
    magnitude = F.abs(exp).cast("string")
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.length(magnitude) < 2, F.concat(F.lit("0"), magnitude)).otherwise(magnitude),
    )
    scientific = F.concat(mantissa, F.lit("e"), exp_text)
    formatted = F.concat(
        sign,
        F.when((exp >= 0) & (exp < 16), positive_plain).when((exp < 0) & (exp >= -4), negative_plain).otherwise(scientific),
    )
    special = F.when(s == "NaN", F.lit("nan")).when(s == "Infinity", F.lit("inf")).when(s == "-Infinity", F.lit("-inf"))
    return F.when(s.isNull(), F.lit(None).cast("string")).when(special.isNotNull(), special).when(exp.isNotNull(), formatted).otherwise(s)
