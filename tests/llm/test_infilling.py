"""Fill-in-the-middle examples against a plain version, and back to the original text."""

from hashlib import sha256

from liftlens.llm import infilling

TEXTS = [None, "", "x", "é😀\n\r\0 ß", "<", "<P", "a <M> b", "<S>", "S>P>M><", "word " * 80_000]


def plain_version(doc_id: int, text: str) -> tuple:
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_examples_match_a_plain_version_and_can_be_undone(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(200)]
    examples = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = examples.withColumn("restored", infilling.restored("output", "form")).collect()
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    for row, (doc_id, text) in zip(sorted(found), rows, strict=True):
        assert tuple(row)[:-1] == (doc_id, *plain_version(doc_id, text or ""))
        assert row.restored == (text or "")


def test_a_text_longer_than_a_slice_is_cut_like_any_other():
    text = "aé" * infilling.SLICE
    assert infilling.unit_ends(text).tolist() == list(range(1, len(text) + 1))


def test_null_ids_and_repeated_rows_have_a_result(spark):
    rows = [(None, "some text"), (None, "some text"), (3, "some text"), (3, "some text")]
    found = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and len(set(found)) == 2
