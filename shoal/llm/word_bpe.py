"""Token ids of a BPE vocabulary with word ends, from a ``tokenizers`` file.

The file's tokenizer lower-cases, drops white space and merges inside words, so a word's ids do not
depend on its neighbours.  Distinct words are encoded once and remembered.  Words of Latin letters
and plain symbols take a fast path that runs the same merges in sentencepiece; all others are encoded
by the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import regex
import sentencepiece
from pyspark import SparkFiles
from tokenizers import Tokenizer

from shoal.llm.piece_model import PackedEncoder, run_merges, serialise_model

WORD_END = "</w>"
# Below this code point lower-casing goes character by character in every library, but for one letter.
LATIN_LIMIT = 0x250
DOTTED_I = "İ"


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies spell bytes: printable Latin-1 as itself, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


_INNER = {byte: chr(0x4E00 + byte) for byte in range(256)}
_LAST = {byte: chr(0x5000 + byte) for byte in range(256)}


def _spell(data: bytes) -> str:
    """A word's bytes as characters, the last one marked as the word's end."""
    return data[:-1].decode("latin-1").translate(_INNER) + _LAST[data[-1]]


class WordBpe:
    """Encodes texts to packed ids (little-endian unsigned 32-bit), without special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        vocabulary = sorted(parts["model"]["vocab"].items(), key=lambda item: item[1])
        special = {token["content"] for token in parts["added_tokens"]}
        self._words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        byte_of = _byte_characters()

        def piece(token: str) -> str:
            if token in special:
                return f"<{token}>"
            data = bytes(map(byte_of.__getitem__, token.removesuffix(WORD_END)))
            return _spell(data) if token.endswith(WORD_END) else data.decode("latin-1").translate(_INNER)

        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(piece(token) for token, _ in vocabulary))
        self.encode = PackedEncoder(lambda text: text.replace("\n", " ").split(" "), self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split, others = [], []
        for word in words:
            if word.isascii():
                word = word.lower()
            elif max(word) < chr(LATIN_LIMIT) and DOTTED_I not in word:
                word = unicodedata.normalize("NFC", word).lower()
            else:
                split.append(None)
                others.append(word)
                continue
            if word.isalpha():
                split.append((word,))
            elif word.isprintable():
                split.append(self._words(word))
            else:
                split.append(None)
                others.append(word)
        parts = list(set(chain.from_iterable(filter(None, split))))
        ids = dict(zip(parts, run_merges(self._model, [_spell(part.encode()) for part in parts]), strict=True))
        encodings = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [
            array("I", next(encodings).ids).tobytes() if found is None else b"".join(map(ids.__getitem__, found))
            for found in split
        ]


@lru_cache(maxsize=1)
def shipped_encoder(file_name: str) -> WordBpe:
    """The encoder of a tokenizer file that Spark shipped to this executor."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return WordBpe(file.read())
