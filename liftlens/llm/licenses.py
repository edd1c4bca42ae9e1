"""Licence scan: notices and identifier tags in texts, and what they allow.

One Aho-Corasick automaton reads the words of a text and finds every notice phrase and every tag
that announces a licence expression, such as ``SPDX-License-Identifier``. The expression behind a tag
is parsed with the shunting-yard algorithm: ``with`` binds closest, then ``and``, then ``or``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from liftlens.llm.batches import id_and_text, map_texts, read

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Notice phrases, in words, and the licence that they name.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASES = BASE_PHRASES | {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "eclipse public license": "epl-2",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
}
TAGS = ("spdx license identifier", "license expression")

#: How freely a work may be used: 1 without conditions.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "mit": 0.9, "isc": 0.9, "bsd": 0.9, "bsd-2-clause": 0.9, "bsd-3-clause": 0.9, "zlib": 0.9, "apache-2": 0.9,
    "cc-by": 0.8,
    "mpl-2": 0.6, "epl-2": 0.6, "lgpl": 0.6, "lgpl-2.1": 0.6, "lgpl-3": 0.6,
    "cc-by-sa": 0.4, "gpl-2": 0.4, "gpl-3": 0.4, "agpl-3": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1,
}
#: What an exception, such as the one for linked programs, adds at most.
EXCEPTION = 0.2

TOKEN = re.compile(r"[ \t\"'=:]*([a-z0-9][a-z0-9.+-]*|[()])")
ENDING = re.compile(r"(-only|-or-later|\+)$")
VERSION = re.compile(r"(?<=^cc0)-[\d.]+$|(?<=-)(by|sa|nc|nd)-[\d.]+$|\.0$")
STRENGTH = {"or": 1, "and": 2, "with": 3}

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double"
)


class Notice(NamedTuple):
    words: int
    label: str | None  # None for a tag, whose expression names the licences
    base: bool


def licence(identifier: str) -> str | None:
    """The label of a licence identifier, without version suffixes that change nothing; None if unknown."""
    name = VERSION.sub(lambda match: match[1] or "", ENDING.sub("", identifier))
    return name if name in FREEDOM else None


def expression(text: str, at: int) -> tuple[set[str], float, int] | None:
    """What the expression at a place of a lower-case text says: its licences, the freedom it leaves, and its end.

    ``or`` leaves the freest choice and ``and`` the strictest. The expression ends before the first
    token that can't continue it, or with the line. None if there is none.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []
    complete = None  # the result of the longest expression so far

    def apply(values: list[float], operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(min(1.0, left + right))
        else:
            values.append(max(left, right) if operator == "or" else min(left, right))

    operand = True
    while match := TOKEN.match(text, at):
        token, at = match[1], match.end()
        if operand and token == "(":
            waiting.append(token)
            continue
        if operand:
            known = licence(token.rstrip("."))
            if waiting and waiting[-1] == "with":
                values.append(EXCEPTION)
            elif known:
                labels.add(known)
                values.append(FREEDOM[known])
            else:
                break
            operand = False
        elif token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(values, operator)
        elif token in STRENGTH:
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[token]:
                apply(values, waiting.pop())
            waiting.append(token)
            operand = True
        else:
            break
        if not operand and "(" not in waiting:
            rest = values.copy()
            for operator in reversed(waiting):
                apply(rest, operator)
            complete = set(labels), rest[0], at
    return complete


@lru_cache(maxsize=1)
def automaton():
    """Finds all phrases and tags in words that are joined by single spaces."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *TAGS):
        found.add_word(f" {phrase} ", Notice(phrase.count(" ") + 1, PHRASES.get(phrase), phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """The values of one text, in the order of the result's columns after the id."""
    text = text.encode().lower().decode()  # A-Z only, which keeps all positions
    words = WORD.findall(text)
    joined = f" {' '.join(words)} "
    starts, base, labels, freedom, tags = [], set(), set(), [], []
    last, at = -1, 0
    for end, notice in automaton().iter(joined):
        last, at = last + joined.count(" ", at, end), end
        if notice.label is None:
            tags.append(last)
            continue
        if notice.base:
            starts.append(last - notice.words + 1)
            base.add(notice.label)
        labels.add(notice.label)
        freedom.append((last, FREEDOM[notice.label]))
    if tags:
        ends = [match.end() for match in WORD.finditer(text)]
        for tag in tags:
            if found := expression(text, ends[tag]):
                labels |= found[0]
                # a phrase inside the expression is one of its licences, not a notice of its own
                freedom = [(word, value) for word, value in freedom if not ends[tag] < ends[word] <= found[2]]
                freedom.append((tag, found[1]))
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), min((value for _, value in freedom), default=0.0),
    )


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences that its whole text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of the three
    base phrases; ``labels`` holds the licences of all phrases and tags. ``score`` tells how freely the
    text may be used, by its strictest notice: 1 without conditions, less with more of them, and 0 for
    texts without a notice, as nothing allows their use. Null and empty texts have no words and no labels. Repeated rows
    give repeated results; other columns are ignored.
    """
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def scan_batch(ids: list, texts: list[str]) -> dict:
        rows = [(i, *scan(text)) for i, text in zip(ids, texts, strict=True)]
        return dict(zip(names, zip(*rows, strict=True) if rows else [()] * len(names), strict=True))

    return map_texts(id_and_text(docs, id_col, text_col), scan_batch, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(read(spark, data_dir, "documents"))
