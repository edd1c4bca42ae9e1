"""The source audit against plain Python, on made-up texts with terms of all lengths."""

import random
import re
from collections import Counter, defaultdict

import pytest

from liftlens.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, item string"


def plain_version(rows: list[tuple], least: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(count: Counter, kept=kept) -> dict:
            total = sum(count[term] for term in kept)
            return {t: 1 + 1000000000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {source: shares(count) for (own, source), count in counts.items() if own == lang}
        together = shares(sum((count for (own, _), count in counts.items() if own == lang), Counter()))
        for source, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o, q in sources.items() if o != source]
            used = [t for t in kept if counts[lang, source][t] and p[t] > together[t]]
            terms = [(-((p[t] - together[t]) ** 2 // (p[t] + together[t])), t) for t in used]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (x[0], x[1].encode()))[: None if part == "pair" else 10]
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    picks = random.Random(2)
    letters = "abcXYZéß😀"
    terms = ["".join(picks.choices(letters, k=k)) for k in range(1, 40) for _ in range(4)] + ["q" * 3000, "Q" * 3000 + "r"]
    found = []
    for i in range(300):
        text = picks.choice([" ", "\n", "_9", "'"]).join(picks.choices(terms, k=picks.randrange(40)))
        found.append((text, picks.choice(["en", "nl", None]), picks.choice(["a", "b", "b", "B", None])))
    found += [(None, "en", "empty"), ("", "xx", "a"), ("12 34", "xx", "b"), ("once", "xx", None)]
    return found + found[:20]


@pytest.mark.parametrize("entries", [source_audit.TABLE_ENTRIES, 50])
def test_audit_matches_plain_python(spark, rows, entries, monkeypatch):
    monkeypatch.setattr(source_audit, "TABLE_ENTRIES", entries)
    docs = spark.createDataFrame([(1, text, lang, source, "t", 1, "i") for text, lang, source in rows], SCHEMA)
    found = source_audit.audit_sources(docs).collect()
    assert len(found) == len(set(found))
    assert {(r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in found} == plain_version(rows, 10)


def test_an_empty_table_has_no_sources(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digits_are_sorted_like_whole_numbers():
    import numpy as np

    rng = np.random.default_rng(1)
    low, high = rng.integers(0, 1 << 63, 5000, np.uint64), rng.integers(0, 3, 5000, np.uint64)
    assert (source_audit.radix_order([low, high]) == np.lexsort([low, high])).all()
