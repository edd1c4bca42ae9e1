"""Encode texts word by word with a public tokenizer, through a cache.

The tokenizer drops white space and never joins tokens across it. So the ids of a text are the ids
of its words in turn, and frequent words need encoding only once per worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in the younger half of a worker's cache. When it is full it becomes the older half, so frequent
#: words stay and the cache holds twice as many, some 120 MB, at most.
CACHE_WORDS = 300_000
#: Letters whose lower case and composition need no context, and plain punctuation.
LETTERS = "".join(chr(code) for code in range(0x100) if chr(code).isalpha() and chr(code) not in "ªµº")
MARKS = ".,;:!?#$%&*|"
SIMPLE = re.compile(f"([{LETTERS}]+)([{MARKS}]*)")


def read_tokenizer(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's definition, to travel with the tasks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word as lower-case letters and the punctuation after them, or else whole, with an empty second part."""
    stems, marks = pc.utf8_rtrim(words, MARKS), pc.utf8_ltrim(words, LETTERS)
    simple = pc.equal(pc.add(pc.binary_length(stems), pc.binary_length(marks)), pc.binary_length(words))
    parts = pc.if_else(simple, pc.utf8_lower(stems), words), pc.if_else(simple, marks, "")
    return tuple(part.to_numpy(zero_copy_only=False) for part in parts)


def split_words(text: str) -> list[str]:
    """Parts between spaces, tabs and line ends; some may be empty."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class WordEncoder(dict):
    """Maps a word to its token ids as little-endian unsigned 32-bit integers, encoding on a miss."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # how the vocabulary writes the bytes of accented letters
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        simple = SIMPLE.fullmatch(word)
        if simple and (simple[2] or not word.islower()):  # put together, so that only its parts are kept
            return self[simple[1].lower()] + (self[simple[2]] if simple[2] else b"")
        ids = self.older.get(word)
        if ids is None and simple:  # one lower-case word: the steps before the model would leave it as it is
            tokens = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelled))
            ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        elif ids is None:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= CACHE_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode_texts(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of each text and a last one, as bytes. Each different word is looked up once, by its parts."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        known = [self[stem] + self[marks] for stem, marks in zip(*word_parts(coded.dictionary), strict=True)]
        known.append(end.to_bytes(4, "little"))
        table = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int32, len(known)) // 4
        firsts = np.cumsum(sizes, dtype=np.int32) - sizes
        counts = words.value_lengths().to_numpy()
        # the last word of the table ends each text
        codes = np.insert(coded.indices.to_numpy(), np.cumsum(counts), len(known) - 1)
        size = sizes[codes]
        ends = np.cumsum(size, dtype=np.int64)
        ids = table[np.repeat(firsts[codes] - (ends - size), size) + np.arange(ends[-1])]
        offsets = np.concatenate([[0], ends[np.cumsum(counts + 1) - 1]]) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder that the tasks of one Python worker share."""
    return WordEncoder(definition)
