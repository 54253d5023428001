"""Byte-pair merges run by sentencepiece for a vocabulary given as pieces in merge order."""

from __future__ import annotations

import struct
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece

CACHED_PIECES = 1 << 20
CACHED_LENGTH = 48
GROUP_CHARS = 1 << 20
BATCH_BYTES = 8 << 20

# Message fields and values of the public sentencepiece model format.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, an integer or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialise_model(pieces: Iterable[str]) -> bytes:
    """A sentencepiece BPE model whose ids are the pieces' positions, scored by negative rank.

    It leaves texts as they are: identity normalisation, no added prefix, white space neither
    collapsed nor escaped.  The unknown piece, which the format demands, takes the id after the last.
    """
    body = [_field(1, _field(1, piece.encode()) + _field(2, -float(rank)) + _field(3, _NORMAL)) for rank, piece in enumerate(pieces)]
    unknown = len(body)
    body.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN)))
    trainer = _field(3, _BPE) + _field(4, len(body)) + _field(40, unknown)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(body) + _field(2, trainer) + _field(3, normalizer)


def run_merges(model: sentencepiece.SentencePieceProcessor, spelt: list[str]) -> list[bytes]:
    """The ids of each spelt string, packed as little-endian unsigned 32-bit integers."""
    return [array("I", ids).tobytes() for ids in model.encode(spelt, num_threads=1)]


class PackedEncoder:
    """Encodes texts as packed ids, remembering the ids of short pieces between texts."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]]) -> None:
        self._split = split
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        known = self._known
        split = [self._split(text) for text in texts]
        fresh = list(set(chain.from_iterable(split)).difference(known))
        known.update(zip(fresh, self._encode(fresh), strict=True))
        packed = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        if len(known) > CACHED_PIECES:
            known.clear()
        else:
            for piece in fresh:
                if len(piece) > CACHED_LENGTH:
                    del known[piece]
        return packed


def text_groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """A column's texts in groups of about a million characters, with the row each group starts at."""
    start, group, size = 0, [], 0
    for row, value in enumerate(column):
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield start, group
            start, group, size = row + 1, [], 0
    if group:
        yield start, group
