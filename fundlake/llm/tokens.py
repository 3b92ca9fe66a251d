"""Token ids of texts, by a public tokenizer file whose tokens never span white space."""

from __future__ import annotations

import os
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words and parts of words whose ids a task keeps; the cache starts anew when it is full.
CACHED = 1_000_000
CACHED_LETTERS = 40

#: What the tokenizer's own split pattern finds in lower-case Latin words.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9\u0080-￿]+")
_PLAIN = re.compile(r"[!-~A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level vocabularies write these bytes as letters from U+0100 on, and all others as themselves.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


def default_tokenizer() -> str:
    """The word BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _WordIds(dict):
    """Ids of each word as little-endian 32-bit integers, found when first asked for.

    Encoding word by word gives the ids of the whole text.  Words of Latin
    letters, digits and ASCII signs go to the model part by part, which saves
    most of the time that the tokenizer takes for a short string; any other
    word takes the tokenizer's whole path.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text) and "<|" not in text and unicodedata.is_normalized("NFC", text):
            ids = b"".join(map(self.part, _PARTS.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= CACHED_LETTERS:
            self[word] = ids
        return ids

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
            if len(part) <= CACHED_LETTERS:
                self.parts[part] = ids
        return ids


class WordEncoder:
    """Encodes batches of texts, keeping the ids of words it has seen."""

    def __init__(self, path: str):
        self.known = _WordIds(path)

    def ids(self, texts: pa.Array, end: int | None = None) -> list[bytes]:
        """The ids of every text as little-endian 32-bit integers, ``end`` after each; a missing text is empty.

        Each distinct word of the batch is looked up once.
        """
        if len(self.known) + len(self.known.parts) > CACHED:
            self.known.clear()
            self.known.parts.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = map(self.known.__getitem__, coded.dictionary.cast(pa.large_binary()).to_pylist())
        joined = pa.array(distinct, pa.large_binary()).take(coded.indices)
        _, ends, ids = joined.buffers()
        firsts = words.offsets.to_numpy() - words.offsets[0].as_py()
        edges = np.frombuffer(ends, np.int64)[firsts].tolist() if len(joined) else [0] * len(firsts)
        data, last = ids.to_pybytes() if ids else b"", b"" if end is None else end.to_bytes(4, "little")
        return [data[a:b] + last for a, b in zip(edges, edges[1:])]


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and process."""
    return WordEncoder(path)
