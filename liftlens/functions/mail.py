"""Expressions that read fields out of raw support-mail text.

All of them are built-in regular-expression and array functions, so the
extraction runs inside whole-stage code generation on the executors. Patterns
use Java syntax: ``(?d)`` makes only ``\\n`` a line end, as in Python, and
``WS`` spells out Unicode whitespace (as Python's ``\\s`` matches it) without
the slower Unicode character-class mode.

Regexes over the whole text are meant to be evaluated once per mail (see
``liftlens.operators.mail.mail_records``, which projects them into columns
first and parses the short results in a second projection).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlens.functions.text import WS, strip_ws
from liftlens.functions.time import parse_iso_datetime

UNKNOWN_COMPANY = "Unknown"
UNIT_PATTERN = r"(?i)UP-([0-9]{1,7})"

UNIT_SEARCH_CHARS = 3000

# Log-line words and code letters of the three code kinds.
KINDS = {"E": "Error", "W": "Warning", "S": "Safety"}


def normalized_text(text: Column) -> Column:
    """Mail text with CRLF line ends read as LF."""
    return F.regexp_replace(text, "\r\n", "\n")


def header_value(text: Column, name: str) -> Column:
    """Trimmed value of the first line starting with ``name:`` (any case); ``''`` if absent.

    The whitespace after the colon may span line breaks, so an empty header
    takes the next line's text.
    """
    pattern = rf"(?imd)^{name}:{WS}*(.*)$"
    return strip_ws(F.regexp_extract(text, pattern, 1))


def mail_date(date_header: Column) -> Column:
    """The ``Date:`` header value as a timestamp when it reads ``yyyy-MM-dd[( |T)HH:mm[:ss]]``."""
    return parse_iso_datetime(date_header)


def mail_company(from_header: Column) -> Column:
    """The ``From:`` header value, ``Unknown`` when absent or empty."""
    return F.when(from_header.isNull() | (from_header == ""), F.lit(UNKNOWN_COMPANY)).otherwise(from_header)


def unit_number(file_name: Column, text: Column) -> Column:
    """Digits of the first ``UP-<1-7 digits>`` in the file name, else in the first 3,000 characters."""
    pool = F.concat_ws("\n", file_name, F.substring(text, 1, UNIT_SEARCH_CHARS))
    return F.nullif(F.regexp_extract(pool, UNIT_PATTERN, 1), F.lit("")).cast("long")


def _as_codes(numbers: Column, prefix: str, known: Sequence[str] | None) -> Column:
    """``prefix`` + integer text of each digit run, unknown codes dropped, distinct in first-seen order."""
    codes = F.transform(numbers, lambda n: F.concat(F.lit(prefix), F.regexp_replace(n, r"^0+(?=[0-9])", "")))
    if known is not None:
        known_arr = F.array(*[F.lit(c) for c in sorted(set(known))]) if known else F.array().cast("array<string>")
        codes = F.filter(codes, lambda c: F.array_contains(known_arr, c))
    return F.array_distinct(codes)


def logged_codes(text: Column, prefix: str, known: Sequence[str] | None) -> Column:
    """Codes of log lines ``<Kind> Identification nr: <n>`` (any case)."""
    pattern = rf"(?i){KINDS[prefix]}{WS}+Identification{WS}+nr:{WS}*([0-9]+)"
    return _as_codes(F.regexp_extract_all(text, F.lit(pattern), 1), prefix, known)


def compact_block(text: Column, prefix: str) -> Column:
    """The text after the first ``|<prefix>|`` up to the next ``|`` or line end; ``''`` if absent."""
    pattern = rf"(?i)\|{prefix}\|([^|\n\r]*)"
    return F.regexp_extract(text, pattern, 1)


def block_runs(block: Column) -> Column:
    """The digit runs of a compact block, in order."""
    return F.regexp_extract_all(block, F.lit("[0-9]+"), 0)


def compact_codes(runs: Column, prefix: str, known: Sequence[str] | None) -> Column:
    """Codes read literally from a block's digit runs: each run except ``0`` is a code number."""
    return _as_codes(F.filter(runs, lambda r: r != "0"), prefix, known)


def prefer_logged(logged: Column, compact: Column) -> Column:
    """Logged codes of a kind; when none is valid, the compact-block codes. Never NULL."""
    return F.when(F.size(logged) > 0, logged).otherwise(compact)


def bitmask_codes(runs: Column, prefix: str) -> Column:
    """Codes of the bits set in a compact block read as a 32-bit mask.

    Exactly four digit runs ``a b c d`` give ``(a*2^24 + b*2^16 + c*2^8 + d)
    mod 2^32``; code ``prefix + i`` for each set bit i, ascending. NULL
    without a block or with another number of runs (an absent block has none).
    """

    def part(i: int, bits: int) -> Column:
        v = runs.getItem(i).try_cast("decimal(38,0)")
        return F.pmod(v, F.lit(2 ** (32 - bits)).cast("decimal(38,0)")) * F.lit(2**bits).cast("decimal(38,0)")

    mask = F.pmod(part(0, 24) + part(1, 16) + part(2, 8) + part(3, 0), F.lit(2**32).cast("decimal(38,0)")).cast("long")
    bits = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.getbit(mask, i) == 1)
    codes = F.transform(bits, lambda i: F.concat(F.lit(prefix), i.cast("string")))
    return F.when(F.size(runs) == 4, codes)
