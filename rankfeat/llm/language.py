"""Language identification by prediction by partial matching.

For every language a tree of byte contexts counts what followed each context in a sample of its
texts.  A text is coded with every tree: a byte that is known after the longest context costs as
many bits as its frequency there says; otherwise the coder pays for an escape and tries the next
shorter context.  An escape hands its whole probability to the bytes that the context doesn't
know, so the lengths are those of a complete code.  The language with the shortest code wins.

The counts are frozen before any text is scored, so the cost of a byte depends on the bytes
before it alone.  That makes it a lookup, done for all positions of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfeat.llm.storage import read_table
from rankfeat.llm.text_arrays import blocks

# The longest context, in bytes.
ORDER = 4

# The trees learn from about so many characters: at most so many a language, and in all.
LANGUAGE_CHARS = 1 << 20
SAMPLE_CHARS = 1 << 23

UNKNOWN = "und"

_PIECE_CHARS = 2048
_COMPARED_TOGETHER = 8
_POSITIONS_TOGETHER = 1 << 18


def grams(data: np.ndarray, order: int) -> np.ndarray:
    """For every byte: itself and the ``order`` bytes before it as one number, the byte last."""
    out = np.zeros(len(data), np.uint64)
    for back in range(order, -1, -1):
        out <<= np.uint64(8)
        out[back:] |= data[:len(data) - back]
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and which of them do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class _Level:
    """What follows contexts of one length: sorted grams with their bits per language, and sorted
    contexts with the bits of their escape (0 for a language that doesn't know the context)."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _levels(samples: Sequence[bytes], order: int) -> list[_Level]:
    """The context trees of some languages, side by side."""
    levels: list[_Level] = []
    for k in range(order + 1):
        counted = [np.unique(grams(np.frombuffer(s, np.uint8), k)[k:], return_counts=True) for s in samples]
        keys = np.unique(np.concatenate([g for g, _ in counted]))
        contexts, context_of = np.unique(keys >> np.uint64(8), return_inverse=True)
        if k:  # every gram also occurs without its first byte
            shorter = levels[-1].bits[_find(levels[-1].grams, keys & np.uint64((1 << 8 * k) - 1))[0]].astype(float)
        else:
            shorter = np.full((len(keys), len(samples)), 8.0)
        bits, escapes = shorter.copy(), np.zeros((len(contexts), len(samples)))
        for i, (known, n) in enumerate(counted):
            at = _find(keys, known)[0]
            context = context_of[at]
            total, kinds = np.bincount(context, n, len(contexts)), np.bincount(context, minlength=len(contexts))
            # The escape's share, spread over what the shorter context leaves for unknown bytes.
            left = 1 - np.bincount(context, 2.0 ** -shorter[at, i], len(contexts))
            seen = kinds > 0
            escapes[seen, i] = np.log2(np.maximum(left[seen], 1e-9)) - np.log2(kinds[seen] / (total[seen] + kinds[seen]))
            bits[:, i] += escapes[context_of, i]
            bits[at, i] = np.log2((total + kinds)[context] / n)
        levels.append(_Level(keys, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return levels


@dataclass
class LanguageModel:
    """Context trees of ``languages``, a few languages in each of ``groups``."""

    languages: list[str]
    groups: list[list[_Level]]

    @classmethod
    def fit(cls, samples: dict[str, bytes], order: int = ORDER) -> LanguageModel:
        languages = sorted(samples)
        parts = [languages[i:i + _COMPARED_TOGETHER] for i in range(0, len(languages), _COMPARED_TOGETHER)]
        return cls(languages, [_levels([samples[name] for name in part], order) for part in parts])

    def code_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The code length in bits of each text (row) in each language (column); ``offsets`` has
        the texts' first bytes in ``data``, and the end."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        if not self.groups:
            return out
        order = len(self.groups[0]) - 1
        for begin in range(0, len(data), _POSITIONS_TOGETHER):
            end = min(begin + _POSITIONS_TOGETHER, len(data))
            before = min(begin, order)
            whole = grams(data[begin - before:end], order)[before:]
            first, last = np.searchsorted(offsets, begin, side="right") - 1, np.searchsorted(offsets, end)
            starts = offsets[first:last]
            reach = np.full(end - begin, order)  # contexts never begin before their text
            for k in range(order - 1, -1, -1):
                at = starts + k - begin
                reach[at[(at >= 0) & (at < end - begin)]] = k
            filled = np.flatnonzero(np.diff(np.append(np.maximum(starts, begin), end)))
            parts = [_bits(levels, whole, reach) for levels in self.groups]
            out[first + filled] += np.hstack([np.add.reduceat(p, np.maximum(starts[filled] - begin, 0), dtype=float) for p in parts])
        return out


def _bits(levels: list[_Level], whole: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Bits of every byte in every language, from the longest context that any language knows."""
    total = np.zeros((len(whole), levels[0].bits.shape[1]), np.float32)
    rest = np.arange(len(whole))
    for k in range(len(levels) - 1, -1, -1):
        level, keys = levels[k], whole[rest] & np.uint64((1 << 8 * (k + 1)) - 1)
        at, known = _find(level.grams, keys)
        usable = reach[rest] >= k
        known &= usable
        total[rest[known]] += level.bits[at[known]]
        rest, keys, usable = rest[~known], keys[~known], usable[~known]
        at, known = _find(level.contexts, keys >> np.uint64(8))
        known &= usable
        total[rest[known]] += level.escapes[at[known]]
    total[rest] += 8
    return total


def is_held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, never trains the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sampled_texts(docs: DataFrame, language_chars: int = LANGUAGE_CHARS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """About ``language_chars`` characters of every language of ``docs`` (doc_id, text, lang), and
    ``sample_chars`` in all.

    Pieces are drawn from anywhere in the texts, by a hash of doc_id and place.  The share to draw
    is known from the languages' sizes first, so only the sample itself is gathered.
    """
    known = docs.filter("lang is not null and text != ''").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum(F.char_length("text")).alias("n")).collect()}
    if not sizes:
        return {}
    wanted = min(language_chars, sample_chars // len(sizes))
    shares = docs.sparkSession.createDataFrame([(lang, wanted / n) for lang, n in sizes.items()], "lang string, share double")
    places = F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / _PIECE_CHARS).cast("int"))
    draw = lambda i: F.pmod(F.xxhash64("doc_id", i), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    piece = lambda i: F.substr(F.col("text"), i * _PIECE_CHARS + 1, F.lit(_PIECE_CHARS))
    drawn = (
        known.join(F.broadcast(shares), "lang")  # one row per language
        .select("lang", F.explode(F.transform(F.filter(places, draw), piece)).alias("piece"))
    )
    out: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, drawn.collect())):
        out.setdefault(lang, []).append(text)
    return {lang: "\n".join(pieces).encode() for lang, pieces in out.items()}


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``lang_pred``, ``score`` (how likely that
    language is among those learned, all equally likely before) and ``bits``, the text's code
    length in it.

    Null texts and texts without a letter are :data:`UNKNOWN` with a score of 0, as is every text
    if no language was learned.  Texts are read whole; repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of entries per sampled character

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in filter(len, batches):
            for first, data, offsets in blocks(batch.column(1)):
                bits = model.code_bits(data, offsets)
                if not model.languages:  # one column to choose from, never chosen
                    bits = np.zeros((len(bits), 1))
                readable = batch.column(2).slice(first, len(bits)).to_numpy(zero_copy_only=False) & bool(model.languages)
                best = np.where(readable, bits.argmin(axis=1), len(model.languages))
                least = bits.min(axis=1, keepdims=True)
                likely = 1 / np.exp2(least - bits).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(bits)), pa.array(names[best], pa.string()),
                        pa.array(np.where(readable, likely, 0.0)), pa.array(least[:, 0], mask=~readable),
                    ],
                    names=["doc_id", "lang_pred", "score", "bits"],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", has_letter.alias("readable")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, bits double")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(sampled_texts(docs.filter(~is_held_out())))
    return predicted_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits")
