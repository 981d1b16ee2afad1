"""Byte-level BPE encoding and decoding of whole documents.

Short texts are encoded at once.  A long text is cut into pieces, the pieces are encoded
independently, and neighbours are joined pairwise as a tree: around each cut a window is
encoded again and grown until its first tokens equal the left side's and its last tokens
the right side's.  From there on both encodings are the same, so the joined ids are exactly
those of the whole text, while no merge ever works on more than a window.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rankfeat.llm.columns import map_batches, quoted
from rankfeat.llm.storage import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# The split pattern of the byte-level vocabulary: contractions, letters, numbers, other
# signs (each with an optional leading space), and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 32_768
WINDOW_BYTES = 256
AGREEING_TOKENS = 8


def _byte_of_symbol() -> dict[str, int]:
    """Printable stand-ins of the vocabulary file: printable bytes stand for themselves and
    the others, in order, for the code points from 256."""
    kept = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding_of(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file's text; ids are merge ranks in this format."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes and decodes single texts of any length."""

    def __init__(self, encoding: tiktoken.Encoding, piece_chars: int = PIECE_CHARS, window_bytes: int = WINDOW_BYTES):
        self.encoding, self.piece_chars, self.window_bytes = encoding, piece_chars, window_bytes
        self._special = {encoding.encode_single_token(s): s for s in encoding.special_tokens_set}

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; the vocabulary's special tokens are recognised in it."""
        if len(text) <= self.piece_chars:
            return self.encoding.encode(text, allowed_special="all")
        out: list[int] = []
        begin = 0
        while begin <= len(text):  # special tokens split the text before anything else
            at, special = min(((at, s) for s in self._special.values() if (at := text.find(s, begin)) >= 0), default=(len(text), None))
            out += self._encode_ordinary(text[begin:at])
            if special is None:
                break
            out.append(self.encoding.encode_single_token(special))
            begin = at + len(special)
        return out

    def _encode_ordinary(self, text: str) -> list[int]:
        parts = [self.encoding.encode_ordinary(text[i:i + self.piece_chars]) for i in range(0, len(text), self.piece_chars)]
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0] if parts else []

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two encoded neighbours' concatenated text."""
        size = self.window_bytes
        while True:
            keep, tail = self._tail(left, size)
            skip, head = self._head(right, size)
            middle = self.encoding.encode_ordinary((tail + head).decode("utf-8"))
            whole_left, whole_right = keep == 0, skip == len(right)
            n = AGREEING_TOKENS
            if (whole_left or middle[:n] == left[keep:keep + n] and keep + n <= len(left)) and (
                whole_right or middle[-n:] == right[skip - n:skip] and skip >= n
            ):
                return left[:keep] + middle + right[skip:]
            size *= 2

    def _tail(self, ids: list[int], size: int) -> tuple[int, bytes]:
        """The last tokens of at least ``size`` bytes that begin at a character."""
        at, length = len(ids), 0
        while at and (length < size or first & 0xC0 == 0x80):
            at -= 1
            token = self.encoding.decode_single_token_bytes(ids[at])
            length, first = length + len(token), token[0]
        return at, self.encoding.decode_bytes(ids[at:])

    def _head(self, ids: list[int], size: int) -> tuple[int, bytes]:
        """The first tokens of at least ``size`` bytes that end before a character."""
        at, length = 0, 0
        while at < len(ids):
            token = self.encoding.decode_single_token_bytes(ids[at])
            if length >= size and token[0] & 0xC0 != 0x80:
                break
            at, length = at + 1, length + len(token)
        return at, self.encoding.decode_bytes(ids[:at])

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode_bytes(ids).decode("utf-8", errors="replace")


def encode_documents(
    docs: DataFrame,
    vocabulary: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col`` (array of int).

    A null text encodes as an empty one; repeated rows stay; a column already named
    ``ids_col`` is replaced.
    """
    return _with_column(docs, vocabulary, text_col, ids_col, T.ArrayType(T.IntegerType()), _encoded_column)


def decode_documents(docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the decoded text of ``ids_col`` in ``text_col`` (replaced if present);
    null ids decode to an empty text."""
    return _with_column(docs, vocabulary, ids_col, text_col, T.StringType(), _decoded_column)


def _encoded_column(coder: TextEncoder, values: pa.Array) -> pa.Array:
    ids = [np.asarray(coder.encode(t or ""), np.int32) for t in values.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))


def _decoded_column(coder: TextEncoder, values: pa.Array) -> pa.Array:
    return pa.array([coder.decode(ids or []) for ids in values.to_pylist()], pa.string())


def _with_column(docs: DataFrame, vocabulary: str, source: str, target: str, kind: T.DataType, convert) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a fixed-size file
    kept = [c for c in docs.columns if c != target or c == source]
    out = [c for c in docs.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextEncoder(encoding_of(shared.value))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(kept.index(c)) for c in out), convert(coder, rows.column(kept.index(source)))],
                    names=[*out, target],
                )

    schema = T.StructType([*docs.select(*map(quoted, out)).schema.fields, T.StructField(target, kind)])
    return map_batches(docs.select(*map(quoted, kept)), run, schema)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: the number of tokens, the SHA-256 of its ids as little-endian unsigned
    32-bit integers, and of the text decoded from them.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextEncoder(encoding_of(shared.value))
        for batch in batches:
            n, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                n.append(len(ids))
                ids_sha.append(hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest())
                text_sha.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def tokenize_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; returns counts and digests of both."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encoding_digests(read_table(spark, data_dir, "documents"), read_vocabulary(path))
