"""The text operators on small made-up rows, against plain Python versions of their results."""

import base64
import gzip
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from liftlens.llm import decontamination, infilling, language, licenses, likelihood, near_duplicates, packing
from liftlens.llm import quality, repeated_passages, secrets, token_counts
from liftlens.llm.batches import id_and_text, text_key, training_sample
from liftlens.llm.words import WordEncoder, read_tokenizer

WORDS = "stair lift rail motor seat remote battery charger joint sensor track bolt hinge panel switch cable".split()
SCHEMA = "doc_id long, text string, lang string, size int, spans string, component string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made up for the tests: none of these credentials is real.
ODD = [None, "", " \n\t", "x", "ÀÉ ß 12", "A" * 5000, "token = abcdefgh1234", "Same text twice.", "Same text twice."]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, and columns whose names the operators use themselves."""
    rows = [(i, text, None, i, "s", "c") for i, text in enumerate([*ODD, prose(1, 900), prose(1, 900) + " end"])]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


OPERATORS = {
    "secrets": secrets.find_secrets,
    "tokens": token_counts.count_tokens,
    "quality": lambda d: quality.score(d, quality.ByteNetwork()),
    "language": lambda d: language.identify(d, language.fit(d)),
    "likelihood": lambda d: likelihood.score_texts(d, d),
    "near duplicates": near_duplicates.find_near_duplicates,
    "passages": repeated_passages.remove_repeats,
    "infilling": infilling.fill_in_middle,
    "licenses": licenses.find_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row_and_none_for_an_empty_table(docs, name):
    found = [row.doc_id for row in OPERATORS[name](docs).collect()]
    assert sorted(found) == sorted(row.doc_id for row in docs.collect())
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_secrets_in_nested_layers_map_to_the_text():
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode() * 3)).decode()
    twice = base64.b64encode(base64.b64encode(secret.encode())).decode()
    escaped = "".join(f"%{byte:02x}" for byte in secret.encode())
    unicode = "".join(f"\\u{ord(c):04x}" for c in secret)
    for hidden in (packed, twice, escaped, unicode):
        text = f"é see {hidden} here"
        spans = secrets.find_all(text)[0]
        assert spans and all(6 <= start < end <= 6 + len(hidden) for start, _, end in spans)
        assert "hunter" not in secrets.masked(text, "*") and secrets.masked(text, "*").startswith("é see ")
    assert secrets.scan("Token: 'abcdefgh' token=short AKIAABCDEFGHIJKL") == [(0, 0, 16), (30, 1, 46)]


def test_secrets_in_wrapped_and_prefixed_base64():
    # made up for the test
    secret = " ".join(f"line {i * 7919}" for i in range(40)) + " password=hunter2hunter2"
    for data in (secret.encode(), gzip.compress(secret.encode())):
        wrapped, plain = base64.encodebytes(data).decode(), base64.b64encode(data).decode()
        for hidden in (wrapped, wrapped.replace("\n", "\r\n"), f"https://example.com/cb/{plain}", f"key_{plain}"):
            text = f"see {hidden} here"
            spans = secrets.find_all(text)[0]
            assert spans and all(4 <= start < end <= 4 + len(hidden) for start, _, end in spans)


def test_secrets_beside_unprintable_characters_and_in_all_members():
    # made up for the test
    secret = b"password=hunter2hunter2"
    members = gzip.compress(b"first") + gzip.compress(secret)
    large = gzip.compress(b"some text. " * (4 << 20) + secret)
    for data in (b"\xef\xbb\xbf" + secret, b"A=1\0" + secret + b"\0B=2", b"\x1b[1m" + secret, members, large):
        found, _, unopened = secrets.find_all(base64.b64encode(data).decode())
        assert found and not unopened


def test_token_counts_match_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.n_bytes == len(texts[row.doc_id].encode())


def test_known_words_are_not_encoded_again_with_capitals_or_punctuation(monkeypatch):
    encoder = WordEncoder(read_tokenizer())
    texts = ["Rail, RAIL; <|ENDOFTEXT|> él. W\u030a, (rail) 'S", "", "ÉL... ,;"]
    expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    found = encoder.encode_texts(pa.array(texts), 1).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    monkeypatch.delattr(WordEncoder, "__missing__")
    assert len(encoder.encode_texts(pa.array(["RAIL. él, Rail... Él;"]), 1)) == 1


def test_packing_holds_every_token_once(docs):
    rows = packing.pack(docs, size=64).collect()
    by_sequence: dict = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == by_sequence.get(row.sequence_id, 0)
        by_sequence[row.sequence_id] = row.offset + row.length
    assert max(by_sequence.values()) <= 64
    copies = sum(row.doc_id == 10 for row in docs.collect())
    assert sum(r.length for r in rows if r.doc_id == 10) == copies * next(r.doc_tokens for r in rows if r.doc_id == 10)
    assert next(r for r in rows if r.doc_id == 0).ids_crc32 == zlib.crc32(b"\1\0\0\0")


def test_packing_joins_related_documents_stored_far_apart(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), 6)) for _ in range(4000)]
    topics = [" ".join(rng.choice(words, 40)) for _ in range(1500)]
    rows = [(i, f"{topics[i % 1500]} {prose(i, 4)}") for i in range(3000)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), size=256).collect()
    inside: dict = {}
    for row in packed:
        inside.setdefault(row.doc_id, set()).add(row.sequence_id)
    assert sum(bool(inside[i] & inside[i + 1500]) for i in range(1500)) > 750


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(seed, 120).split() for seed in range(4)]
    texts = [" ".join([*words[:cut], "changed", *words[cut + 1 :]]) for words in base for cut in range(0, 120, 12)]
    # copies whose similarities to each other lie on both sides of the limit
    picks = random.Random(5)
    words = prose(9, 120).split()
    for copy in range(40):
        changed = set(picks.sample(range(120), 3 + copy % 3))
        texts.append(" ".join(f"changed{copy}" if i in changed else word for i, word in enumerate(words)))
    texts += [None, "", "one", "ONE", "two words"]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)
    sets = [{tuple(w[i : i + 2]) for i in range(max(len(w) - 1, bool(w)))} for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == {
        (i, len(s), group[i]) for i, s in enumerate(sets)
    }


def test_repeated_passages_match_brute_force(spark):
    shared = prose(5, 200)
    texts = [prose(6, 90) + shared[:450], shared[30:] + prose(7, 80), shared[:399], "é" * 300, prose(8, 300), shared[100:520] * 2]
    data, length = [text.encode() for text in texts], 400
    seen: dict = {}
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at : at + length], []).append((i, at))
    gone = {(i, at + k) for places in seen.values() if len(places) > 1 for i, at in places for k in range(length)}
    rows = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        kept = bytes(byte for k, byte in enumerate(data[row.doc_id]) if (row.doc_id, k) not in gone)
        assert bytes(row.kept) == kept and row.n_removed == len(data[row.doc_id]) - len(kept)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    item = prose(11, 40)
    texts = [f"{prose(12, 300)} {item.upper()}! {prose(13, 50)}", prose(14, 400), None, item[:60], f"start {' '.join(item.split()[2:])}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in decontamination.find_leaks(docs, items).collect()}
    assert {(0, 7, 300), (4, 7, 0)} >= found and (0, 7, 300) in found
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_match_a_plain_search(spark):
    """Every window of an item's size against the item, also short items, repeated rows and clashing columns."""
    picks = random.Random(8)
    items = {i: prose(i, n) for i, n in enumerate((1, 3, 4, 5, 6, 40, 41, 60), 100)} | {200: "unheard of", 201: "never seen"}
    texts = []
    for i in range(60):
        words = prose(1000 + i, 300).replace("stair", "stairs").split() if i % 2 else ["filler"] * 50
        for item in picks.sample(sorted(items), 2):
            copied = items[item].split()
            for _ in range(picks.choice([0, 0, 1, 3])):
                copied[picks.randrange(len(copied))] = "changed"
            at = picks.randrange(len(words))
            words[at:at] = copied
        texts.append(" ".join(words))
    rows = [(i, text, 1, 2) for i, text in enumerate([*texts, "word " * 60_000 + items[105]])]
    docs = spark.createDataFrame([*rows, rows[0], rows[0], (5, "another text of the same id " + items[106], 1, 2)], "doc_id long, text string, words int, item int")
    benchmark = spark.createDataFrame([(i, text, 3, 4) for i, text in items.items()], "item_id long, text string, h int, start int")

    def grams(words: list[str], size: int) -> Counter:
        return Counter(tuple(words[at : at + size]) for at in range(len(words) - size + 1))

    expected = set()
    for row in set(docs.collect()):
        words = row.text.split()
        for item, text in items.items():
            wanted = text.split()
            size = min(5, len(wanted))
            known = grams(wanted, size)
            starts = {at - p for at in range(len(words)) for p in range(len(wanted)) if words[at] == wanted[p] and tuple(words[at : at + size]) in known}
            for start in {max(0, min(at, len(words) - len(wanted))) for at in starts}:
                window = grams(words[start : start + len(wanted)], size)
                common = (window & known).total()
                if common / (window.total() + known.total() - common) >= 0.8:
                    expected.add((row.doc_id, item))
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def held_out_share(rows, right) -> float:
    held = [row for row in rows if row.held_out]
    return sum(map(right, held)) / len(held)


def test_classifiers_on_held_out_rows(spark, sf_dir):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    found = language.document_languages(spark, sf_dir).collect()
    assert held_out_share(found, lambda r: r.lang_pred == docs[r.doc_id]) > 0.95
    scored = [r for r in quality.document_quality(spark, sf_dir).collect() if r.doc_id in labels]
    assert held_out_share(scored, lambda r: r.predicted == labels[r.doc_id]) > 0.9


def test_unlabelled_documents_stay_if_they_have_a_letter(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect() if any(map(str.isalpha, r.text or ""))}


def test_copies_take_one_place_in_a_training_sample(spark):
    rows = [(prose(i, 20), "en") for i in range(40)] + [("copied text", "en")] * 400
    texts = spark.createDataFrame(rows, "text string, label string")
    sample = training_sample(texts.select(*text_key("text"), "label"), texts, "text", 100, 1_000_000)
    assert sorted(row.text for row in sample) == sorted({text for text, _ in rows})


def test_a_language_of_long_texts_is_learned(spark):
    rows = [(i, prose(i, 30), "en") for i in range(20)]
    rows += [(i, "één lift gaat niet omhoog " * 1000, "nl") for i in range(20, 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(docs)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_learning_languages_takes_little_memory():
    texts = [prose(i, 12) for i in range(3_000)]
    tracemalloc.start()
    language.KernelClassifier(texts, ["en", "nl"] * 1_500)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 64 << 20


def test_likelihood_counts(spark):
    docs = spark.createDataFrame([(1, "A b a"), (2, "b new"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in likelihood.score_texts(docs, docs.where("doc_id = 1")).collect()}
    assert [(r.n_tokens, r.n_known, r.train_tokens) for _, r in sorted(rows.items())] == [(4, 4, 4), (3, 2, 4), (1, 1, 4)]
    assert rows[2].base_score == pytest.approx(np.log10([2 / 8, 1 / 8, 2 / 8]).sum())
    assert rows[2].score < rows[3].score < 0
    assert re.fullmatch(r"-\d+\.\d+", str(rows[1].score))


def test_piece_likelihood_sums_all_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY)
    with open(path, "rb") as file:
        vocabulary = file.read()
    model = SentencePieceProcessor(model_proto=vocabulary)
    counts = np.random.default_rng(0).integers(0, 1000, model.get_piece_size()) + 1.0
    lattice = likelihood.Lattice(vocabulary, counts - 1, 0)
    share = dict(enumerate(counts / counts.sum()))

    def brute(text: str) -> float:
        if not text:
            return 1.0
        spelled = np.prod([share[model.piece_to_id(f"<0x{byte:02X}>")] for byte in text[0].encode()])
        total = spelled * brute(text[1:])
        for end in range(1, len(text) + 1):
            piece = model.piece_to_id(text[:end])
            if piece != model.unk_id():
                total += share[piece] * brute(text[end:])
        return total

    words = ["lift", "a", "été", "stairs", "😀x", "zzqj", "\0n", "lift"]
    found = lattice.likelihoods([word.encode() for word in words])
    assert found == pytest.approx([np.log(brute("▁" + word)) for word in words])
    # a long word, alone and among others
    long = b"stair" * 4000
    assert lattice.likelihoods([b"a", long, b"b"])[1] == pytest.approx(lattice.likelihoods([long])[0])
    assert len(lattice.likelihoods([])) == 0


def test_frequent_words_stay_within_their_bound(spark, monkeypatch):
    counts = spark.createDataFrame([(str(i).encode(), i) for i in range(1, 200)], "word binary, n long")
    assert len(likelihood.frequent_words(counts)) == 199
    monkeypatch.setattr(likelihood, "TABLE_WORDS", 50)
    found = sorted(row.n for row in likelihood.frequent_words(counts))
    assert 25 <= len(found) <= 50 and found == list(range(200 - len(found), 200))


def test_token_frequencies_are_those_of_the_whole_table(spark):
    texts = [*ODD, prose(2, 300), prose(3, 300), "stair stair stair"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    definition = read_tokenizer()
    tokens, counted = packing.encoded(id_and_text(docs, "doc_id", "text"), definition)
    weights = packing.token_weights(counted)
    tokenizer = Tokenizer.from_str(definition)
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID] for text in texts]
    frequency = np.zeros(len(weights.idf))
    for found in ids:
        frequency[list(set(found))] += 1
    assert tokens.count() == weights.total == len(texts)
    assert weights.mean == pytest.approx(np.mean([len(found) for found in ids]))
    assert weights.idf == pytest.approx(np.log1p((len(texts) - frequency + 0.5) / (frequency + 0.5)), rel=1e-5)
