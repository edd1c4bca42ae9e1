"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

One match of ``(unit)*`` covers a whole text and keeps the end of every repetition. Their number is
the length of the text, and the cuts are read from them by position. A unit is one code point.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, map_texts, read

#: What opens the prefix, the suffix and the middle of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that stay as they are, and of the others that begin with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Captures of one match take some 200 bytes each; a longer text is matched in slices of this size.
SLICE = 1 << 18

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@lru_cache(maxsize=1)
def repeated_unit():
    import regex

    return regex.compile(r"(.)*", regex.DOTALL)


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of a text ends."""
    slices = range(0, len(text), SLICE)
    found = [repeated_unit().fullmatch(text, at, at + SLICE).ends(1) for at in slices]
    return np.concatenate([np.array(ends, np.int64) for ends in found]) if found else np.zeros(0, np.int64)


def draws(doc_id: int | None, seed: str) -> list[int]:
    """Four numbers of 32 bits that depend on the id and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12)]


def example(text: str, drawn: list[int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """Length in units, form, characters of prefix and middle, and the rearranged text."""
    ends = unit_ends(text)
    n = len(ends)
    marked = any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or drawn[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    first, second = (int(ends[units - 1]) if units else 0 for units in sorted(draw % (n + 1) for draw in drawn[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if drawn[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame,
    seed: str = "1",
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One training example per document, as ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` for
    an unchanged text. Texts that are null, empty or hold a marker themselves stay plain. ``n`` is
    the length; ``prefix_chars`` and ``middle_chars`` are null for plain texts. Cuts and forms depend
    on the id and ``seed`` alone, so a repeated row gives the same example again. Null ids share
    their draws. Other columns are ignored.
    """

    def arrange(ids: list, texts: list[str]) -> dict:
        rows = [example(text, draws(i, seed), plain_percent, suffix_first_percent) for i, text in zip(ids, texts, strict=True)]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return {"doc_id": ids} | dict(zip(("n", "form", "prefix_chars", "middle_chars", "output"), columns, strict=True))

    return map_texts(id_and_text(docs, id_col, text_col), arrange, SCHEMA)


def restored(output: str, form: str) -> Column:
    """The original text of an example, from the columns that hold it and its form."""

    def after(marker: str, until: str | None = None) -> Column:
        rest = F.split_part(F.col(output), F.lit(marker), F.lit(2))
        return rest if until is None else F.split_part(rest, F.lit(until), F.lit(1))

    return (
        F.when(F.col(form) == "psm", F.concat(after(PREFIX, SUFFIX), after(MIDDLE), after(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(after(PREFIX, MIDDLE), after(MIDDLE), after(SUFFIX, PREFIX)))
        .otherwise(F.col(output))
    )


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, with checksums of the example and of the text rebuilt from it."""
    examples = fill_in_middle(read(spark, data_dir, "documents"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
