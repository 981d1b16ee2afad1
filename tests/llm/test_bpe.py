"""BPE encoding against the reference tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from rankfeat.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")

# Made-up texts with everything that splitting treats specially.
ODD_TEXTS = [
    "", " ", "  a  b ", "don't we'll\n\n\n x", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "日本語テキスト" * 30,
    "x" * 3000, "ab" * 2000 + " " * 500 + "12" * 900, "é   ñ\r\n\t", "🙂👩‍👩‍👧" * 80, "\x00\x01", "'" * 700, "𝔘𝔫𝔦 ¼ ٣",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_pieces_join_to_the_whole_encoding(library):
    rng = random.Random(3)
    encoding = bpe.encoding_of(bpe.read_vocabulary(PATH))
    alphabet = ["a", "b", "the", " ", "  ", "\n", "é", "日", "🙂", "'s", "1", "..", "ing", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 600))) for _ in range(150)]
    for piece, window in ((7, 4), (50, 16), (400, 64)):
        coder = bpe.TextEncoder(encoding, piece_chars=piece, window_bytes=window)
        for text in texts:
            expected = library.encode(text, add_special_tokens=False).ids
            assert coder.encode(text) == expected, (piece, text[:80])
            assert coder.decode(expected) == text


def test_documents_keep_rows_and_columns(spark):
    rows = [(1, None, "p"), (1, None, "p"), (None, "hello world", None), (3, "x" * 70_000, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    vocabulary = bpe.read_vocabulary(PATH)
    encoded = bpe.encode_documents(docs, vocabulary)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    back = bpe.decode_documents(encoded.withColumnRenamed("text", "before"), vocabulary).collect()
    assert sorted((r.before or "") == r.text for r in back) == [True] * 4
    assert encoded.limit(0).count() == 0


def test_digests(spark, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ODD_TEXTS])], "doc_id long, text string")
    out = {r.doc_id: r for r in bpe.encoding_digests(docs, bpe.read_vocabulary(PATH)).collect()}
    for i, text in enumerate(["", *ODD_TEXTS]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert out[i].n_tokens == len(ids)
        assert out[i].ids_sha256 == hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()
        assert out[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
