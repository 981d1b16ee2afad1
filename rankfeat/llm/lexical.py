"""Ranked lexical search: the best documents for each of many queries.

Documents are indexed in segments, each with one posting list per term that any query uses, so
no posting is ever shuffled.  Every task keeps the best documents of each query over its
segments, and these are merged by query.

Within a segment a query first goes term by term through its short lists and adds up their
scores per document.  The sums then act as one more list with known upper bounds, and the
search goes on document by document, a few at a time: where the sums' bound and the long lists'
bounds can't reach the lowest score kept so far, the long lists are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfeat.llm.storage import read_table, saved

# How many documents a query gets.
BEST = 50

# A segment ends with so many documents or postings.
SEGMENT_DOCUMENTS = 4096
SEGMENT_POSTINGS = 1 << 20

# Lists of up to this share of a segment's documents are short.
SHORT_SHARE = 1 / 16
BLOCK_DOCUMENTS = 128

# Queries are answered together as long as they have about so many terms.
TERMS_TOGETHER = 1 << 20

_CHUNK_BYTES = 1 << 20
_MERGE_SLOTS = 64


def _folding() -> bytes:
    """Terms are made of digits, letters and everything beyond ASCII; A-Z reads as a-z."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for first, last in ("09", "az"):
        table[ord(first):ord(last) + 1] = range(ord(first), ord(last) + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return bytes(table)


_FOLDED = _folding()


def term_lists(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in stretches of bounded size."""
    folded = (text or "").encode().translate(_FOLDED)
    begin = 0
    while begin < len(folded):
        end = folded.find(b" ", begin + _CHUNK_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[begin:end].split()
        begin = end


def query_terms(items: DataFrame) -> DataFrame:
    """The distinct ``term``s (binary) of every ``item_id`` of ``items`` (item_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                found = sorted(set().union(*term_lists(text.as_py())))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(found), item.type), pa.array(found, pa.binary())], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, term binary").distinct()


def index_segments(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """One row per segment of ``docs`` (doc_id, text): its documents' ids and lengths, and the
    postings of ``terms``, ordered by term and place.

    ``used`` holds the numbers of the terms that occur, ``members`` the lengths of their lists,
    ``places`` and ``counts`` the lists, one after the other.  Documents without any term aren't
    indexed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # about TERMS_TOGETHER at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shared.value)}
        ids: list[int | None] = []
        lengths: list[int] = []
        found: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            sizes = [len(f) for f in found]
            terms, tf = np.concatenate(found), np.concatenate(counts)
            order = np.argsort(terms, kind="stable")
            used, members = np.unique(terms, return_counts=True)
            columns = [
                pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(used, pa.int32()), pa.array(members, pa.int32()),
                pa.array(np.repeat(np.arange(len(sizes)), sizes)[order], pa.int32()), pa.array(tf[order], pa.int64()),
            ]
            for held in (ids, lengths, found, counts):
                held.clear()
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names=names)

        postings = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                length, parts = 0, [np.zeros(0, np.int32)]
                for words in term_lists(text.as_py()):
                    length += len(words)
                    at = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                    parts.append(at[at >= 0])
                if not length:
                    continue
                used, tf = np.unique(np.concatenate(parts), return_counts=True)
                ids.append(doc_id.as_py())
                lengths.append(length)
                found.append(used)
                counts.append(tf)
                postings += len(used)
                if len(ids) >= SEGMENT_DOCUMENTS or postings >= SEGMENT_POSTINGS:
                    yield segment()
                    postings = 0
        if ids:
            yield segment()

    names = ["doc_ids", "lengths", "used", "members", "places", "counts"]
    kinds = ("bigint", "bigint", "int", "int", "int", "bigint")
    schema = ", ".join(f"{n} array<{k}>" for n, k in zip(names, kinds))
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def term_weight(documents: int, holders: int) -> int:
    """The rarer a term among ``documents``, the more it weighs."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


@dataclass
class Best:
    """The best documents of one query so far, best first; null ids come last among equals."""

    size: int
    score: np.ndarray
    missing: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def none(cls, size: int) -> Best:
        return cls(size, np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))

    @property
    def floor(self) -> int:
        """No document with a lower score can enter."""
        return int(self.score[-1]) if len(self.score) == self.size else 1

    def add(self, score: np.ndarray, missing: np.ndarray, doc_id: np.ndarray) -> None:
        new = [np.concatenate(pair) for pair in ((self.score, score), (self.missing, missing), (self.doc_id, doc_id))]
        order = np.lexsort((new[2], new[1], -new[0]))[:self.size]
        self.score, self.missing, self.doc_id = (part[order] for part in new)


class Segment:
    """The posting lists of some documents, with the score of every posting."""

    def __init__(self, row: dict[str, pa.Array], weights: np.ndarray, documents: int, words: int):
        value = lambda name: row[name].to_numpy(zero_copy_only=False)
        ids = row["doc_ids"]
        self.missing = ids.is_null().to_numpy(zero_copy_only=False)
        self.doc_ids = ids.fill_null(0).to_numpy()
        # Python's integers don't overflow on long documents of a very large collection.
        share = np.array([50 + 50 * n * documents // words for n in row["lengths"].to_pylist()], np.int64)
        used, members, self.places, counts = map(value, ("used", "members", "places", "counts"))
        self.scores = np.repeat(weights[used], members) * (1_000_000_000 * counts // (1000 * counts + 20 * share[self.places]))
        ends = np.cumsum(members)
        self.lists = {t: slice(end - n, end) for t, end, n in zip(used.tolist(), ends.tolist(), members.tolist())}
        self.first = np.arange(0, len(self.doc_ids), BLOCK_DOCUMENTS)
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Of a long list: where each block of documents begins in it, and each block's highest
        score."""
        if term not in self._blocks:
            at = self.lists[term]
            starts = np.searchsorted(self.places[at], np.append(self.first, len(self.doc_ids))) + at.start
            highest = np.zeros(len(self.first), np.int64)
            filled = np.flatnonzero(np.diff(starts))
            highest[filled] = np.maximum.reduceat(self.scores[at], starts[filled] - at.start)
            self._blocks[term] = starts, highest
        return self._blocks[term]

    def search(self, terms: list[int], best: Best) -> None:
        """Puts the documents that belong there into ``best``."""
        present = [t for t in terms if t in self.lists]
        if not present:
            return
        total = np.zeros(len(self.doc_ids), np.int64)
        long_lists = []
        for term in present:
            at = self.lists[term]
            if at.stop - at.start <= len(total) * SHORT_SHARE:
                total[self.places[at]] += self.scores[at]
            else:
                long_lists.append(self.blocks(term))
        bound = np.maximum.reduceat(total, self.first) + sum(highest for _, highest in long_lists)
        for block in np.flatnonzero(bound >= best.floor):
            if bound[block] < best.floor:  # it has risen since
                continue
            begin = self.first[block]
            sums = total[begin:begin + BLOCK_DOCUMENTS]
            for starts, _ in long_lists:
                at = slice(starts[block], starts[block + 1])
                sums[self.places[at] - begin] += self.scores[at]
            enter = np.flatnonzero(sums >= best.floor)
            if len(enter):
                best.add(sums[enter], self.missing[begin + enter], self.doc_ids[begin + enter])


def _searched(segments: DataFrame, queries: list[tuple[object, list[int]]], weights: np.ndarray, documents: int, words: int, size: int, kind) -> DataFrame:
    """The best documents of each query in every task: item_id, doc_id, score."""
    shared = segments.sparkSession.sparkContext.broadcast((queries, weights))  # about TERMS_TOGETHER numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best.none(size) for _ in queries]
        for batch in batches:
            for i in range(len(batch)):
                row = {name: column[i].values for name, column in zip(batch.schema.names, batch.columns)}
                segment = Segment(row, weights, documents, words)
                for (_, terms), found in zip(queries, best):
                    segment.search(terms, found)
        for (item, _), found in zip(queries, best):
            if len(found.score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found.score), item_type), pa.array(found.doc_id, mask=found.missing), pa.array(found.score)],
                    names=["item_id", "doc_id", "score"],
                )

    item_type = kind[1]
    return segments.mapInArrow(run, f"item_id {kind[0]}, doc_id bigint, score bigint")


def _ranked(found: DataFrame, size: int) -> DataFrame:
    """The best of all tasks' findings, first within parts of a query's documents."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_SLOTS))
    for keys in (["item_id", slot], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= size)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` best documents of ``docs`` (doc_id, text) for every item of ``items``
    (item_id, text): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores for each of the item's terms that it holds, more for rare terms, for terms
    that it repeats and if it is short.  Equal scores rank by doc_id, null last.  Documents that
    share no term with an item aren't listed.  Null and empty texts have no terms.  Every row of
    ``docs`` is a document of its own; rows of ``items`` with equal ids are one query.
    """
    terms = saved(query_terms(items), "query_terms")
    kind = items.schema["item_id"].dataType.simpleString(), items.limit(0).select("item_id").toArrow().schema.field(0).type
    groups = -(-terms.count() // TERMS_TOGETHER)
    results = []
    for group in range(groups):
        part = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        vocabulary = sorted(set(part["term"].to_pylist()))
        number = {term: i for i, term in enumerate(vocabulary)}
        queries: dict[object, list[int]] = {}
        for item, term in zip(part["item_id"].to_pylist(), part["term"].to_pylist()):
            queries.setdefault(item, []).append(number[term])

        segments = saved(index_segments(docs, vocabulary), "index_segments")
        documents, words = segments.agg(
            F.sum(F.size("doc_ids")), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))
        ).first()
        if not documents:
            continue
        holders = segments.select(F.inline(F.arrays_zip("used", "members"))).groupBy("used").agg(F.sum("members").alias("n")).toPandas()
        weights = np.zeros(len(vocabulary), np.int64)
        weights[holders["used"]] = [term_weight(documents, n) for n in holders["n"].tolist()]
        results.append(_searched(segments, list(queries.items()), weights, documents, words, size, kind))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {kind[0]}, rank int, doc_id bigint, score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return _ranked(found, size)


def search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest, by their words, to each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
