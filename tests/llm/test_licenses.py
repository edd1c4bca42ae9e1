"""Licence notices against a plain word-by-word search, and licence expressions by hand."""

import random
import re

import pytest

from liftlens.llm import licenses


def places(text: str) -> list[tuple[int, str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = []
    for phrase, label in licenses.BASE_PHRASES.items():
        wanted = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return found


def test_places_match_a_word_by_word_search(spark):
    picks = random.Random(4)
    parts = [
        "under the MIT", "under", "the", "license", "License,", "apache license", "Apache-License; Version 2",
        "version", "2", "2.0", "cc by", "CC-BY-NC", "nc", "by", "\n", "é", "cc", "KELVINK", "under the mit license",
    ]
    rows = [(i, " ".join(picks.choices(parts, k=picks.randrange(60)))) for i in range(400)] + [(400, None), (401, "x " * 300_000 + "cc by nc")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row, (_, text) in zip(sorted(found), rows, strict=True):
        expected = places(text or "")
        starts = [start for start, _ in expected]
        assert (row.n_base, row.first_word, row.last_word) == (len(starts), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in expected}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize(("text", "labels", "score"), [
    ("MIT", "mit", 0.9),
    ("GPL-3.0-or-later OR MIT", "gpl-3,mit", 0.9),
    ("GPL-3.0-only AND MIT OR Apache-2.0", "apache-2,gpl-3,mit", 0.9),
    ("GPL-3.0-only AND (MIT OR Apache-2.0)", "apache-2,gpl-3,mit", 0.4),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND CC-BY-4.0", "cc-by,gpl-2", 0.6),
    ("(MIT", "", 0.0),
    ("MIT) and more", "mit", 0.9),
    ("MIT OR unknown", "mit", 0.9),
    ("see the file\nMIT", "", 0.0),
    ("CC0-1.0 AND CC-BY-NC-SA-4.0", "cc-by-nc,cc-by-nc-sa,cc0", 0.2),
    ("MIT OR CC-BY-NC-4.0", "cc-by-nc,mit", 0.9),
    ("", "", 0.0),
])
def test_expressions_behind_a_tag(text, labels, score):
    row = licenses.scan(f"É # SPDX-License-Identifier: {text}\n code")
    assert row[-2] == labels and row[-1] == pytest.approx(score)
