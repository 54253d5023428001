"""Byte-level BPE through a sentencepiece model built from a rank file.

The rank file lists byte strings in the order of their merges.  Each becomes a piece spelt with one
printable character per byte and scored by its negative rank, so sentencepiece merges the same pairs
in the same order as a rank-based encoder.  Texts are split into pre-tokens first, and each pre-token
is encoded separately.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.piece_model import PackedEncoder, run_merges, serialise_model, text_groups

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# One printable character per byte value.
SPELLING = {byte: chr(0x4E00 + byte) for byte in range(256)}


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """Byte strings of a rank file (``base64 rank`` per line), in rank order."""
    rows = [line.split() for line in lines if line.strip()]
    ranked = {int(rank): base64.b64decode(token) for token, rank in rows}
    if sorted(ranked) != list(range(len(rows))):
        raise ValueError("ranks must run from 0 without gaps or repeats")
    return [ranked[rank] for rank in range(len(rows))]


class ByteBpe:
    """Encodes texts to packed ids (little-endian unsigned 32-bit) and decodes them to bytes."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self._tokens = tokens
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=serialise_model("".join(map(SPELLING.get, token)) for token in tokens)
        )
        self.encode = PackedEncoder(regex.compile(pattern).findall, self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return run_merges(self._model, [piece.encode().decode("latin-1").translate(SPELLING) for piece in pieces])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(file_name: str) -> ByteBpe:
    with open(SparkFiles.get(file_name), "rb") as lines:
        return ByteBpe(read_ranks(lines))


def _ship(df: DataFrame, path: str) -> str:
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _with_binary(df: DataFrame, target: str, convert: Callable[[pa.RecordBatch], Iterator[tuple[int, list[bytes]]]]) -> DataFrame:
    """``df`` with a binary column that ``convert`` gives for a batch, some rows at a time."""
    others = [field for field in df.schema.fields if field.name != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, values in convert(batch):
                part = batch.slice(start, len(values))
                columns = [part.column(field.name) for field in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(values, pa.binary())], names=[*(f.name for f in others), target])

    return df.mapInArrow(run, T.StructType([*others, T.StructField(target, T.BinaryType())]))


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of every whole text; a null text counts as empty and has no ids.

    ``ranks_path`` is a rank file that Spark ships to the executors.  A column already named like
    ``ids`` is replaced.  Strings that look like special tokens are ordinary text.
    """
    file_name = _ship(df, ranks_path)

    def convert(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
        for start, texts in text_groups(batch.column(text)):
            yield start, _codec(file_name).encode(texts)

    return _with_binary(df, ids, convert)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for; null ids give empty bytes."""
    file_name = _ship(df, ranks_path)

    def convert(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
        yield 0, [_codec(file_name).decode(value.as_py() or b"") for value in batch.column(ids)]

    return _with_binary(df, decoded, convert)


def round_trip_digests(df: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: token count, SHA-256 of the packed ids and SHA-256 of the decoded bytes."""
    encoded = encode_texts(df.select("doc_id", "text"), ranks_path).select("doc_id", "token_ids")
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
