"""Quality classification of texts with an additive model and pairwise interactions.

Each text is described by a few shares and averages (:data:`FEATURES`).  The model is a sum
of lookup tables, one per feature and some per pair of features, so every score can be read
off and explained.  The tables are learned by cyclic boosting: in turn, each feature gets a
shallow tree on its bins that follows the remaining error, and then each chosen pair.
Scoring finds the bins of all texts at once and adds the tables' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfeat.llm.columns import map_batches
from rankfeat.llm.storage import first_by_hash, read_table, saved
from rankfeat.llm.text_arrays import blocks, shingle_hashes, word_hashes

FEATURES = (
    "log_words", "word_bytes", "upper_share", "digit_share", "stop_share", "symbol_share", "wide_share",
    "line_words", "repeat_share", "distinct_share", "top_word_share", "distinct_triples",
)

# The model is fitted on at most so many labelled texts, chosen by a hash of their id.
MAX_TRAINING_ROWS = 50_000


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for i, members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"-()"), 1):
        table[[ord(c) for c in members]] = i
    signs = [b for b in range(33, 127) if not chr(b).isalnum() and not table[b]]
    table[signs], table[128:], table[ord("\n")], table[[32, 9, 11, 12, 13]] = 4, 5, 6, 7
    return table


_CLASS = _class_table()


def _block_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    kinds = _CLASS[data]
    totals = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[offsets]) for k in range(1, 8)]
    upper, digits, stops, symbols, wide, lines, spaces = totals
    visible = np.maximum(np.diff(offsets) - lines - spaces, 1)
    words, first = word_hashes(data, offsets)
    triples, first_triple = shingle_hashes(data, offsets, 3)
    counts = np.diff(first)
    n = np.maximum(counts, 1)
    same = np.zeros(len(words) + 1, np.int64)
    if len(words):
        same[2:] = np.cumsum(words[1:] == words[:-1])
    repeats = same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]
    distinct, top, distinct_triples = np.ones(rows), np.zeros(rows), np.ones(rows)
    for i in np.flatnonzero(counts):
        found = np.unique(words[first[i]:first[i + 1]], return_counts=True)[1]
        distinct[i], top[i] = len(found), found.max()
        part = triples[first_triple[i]:first_triple[i + 1]]
        distinct_triples[i] = len(np.unique(part)) / len(part)
    return np.column_stack([
        np.log1p(counts), visible / n, upper / visible, digits / visible, stops / visible, symbols / visible, wide / visible,
        counts / (lines + 1), repeats / n, distinct / n ** 0.8, top / n, distinct_triples,
    ])


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` (array of double, see :data:`FEATURES`) of every row; a
    null text is described like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.concatenate([_block_features(data, offsets) for _, data, offsets in blocks(batch.column(1))])
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], names=["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, features array<double>")


def _tree_1d(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf values per bin of a regression tree on ordered bins."""
    out = np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + ridge) + (gradient.sum() - g) ** 2 / (weight.sum() - w + ridge)
        cut = int(gain.argmax()) + 1
        out[:cut] = _tree_1d(gradient[:cut], weight[:cut], depth - 1, ridge)
        out[cut:] = _tree_1d(gradient[cut:], weight[cut:], depth - 1, ridge)
    return out


def _tree_2d(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Values per cell of the best tree that cuts both features once, and its gain."""
    g, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))
    quarters = lambda x: np.stack([x, x[:, -1:] - x, x[-1:] - x, x[-1, -1] - x[:, -1:] - x[-1:] + x])[:, 1:-1, 1:-1]
    g, w = quarters(g), quarters(w)
    if not g.size:
        return np.zeros_like(gradient), 0.0
    gain = (g**2 / (w + ridge)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = g[:, i, j] / (w[:, i, j] + ridge)
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return out, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs, on the scale of log odds."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, n_pairs: int = 10,
        bins: int = 64, coarse_bins: int = 12, rate: float = 0.15, ridge: float = 2.0,
    ) -> AdditiveModel:
        """Learns from features ``x`` and labels ``y`` (0 or 1); without both labels every
        score is the share of label 1 (one half if there are no rows)."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(intercept=float(np.log(share / (1 - share))))
        if len(np.unique(y)) < 2:
            return model
        cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
        model.edges, model.coarse_edges = cuts(bins), cuts(coarse_bins)
        at = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T)]
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        total = np.full(len(y), model.intercept)

        def errors() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for bin_, table in zip(at, model.tables):
                g, h = errors()
                step = rate * _tree_1d(np.bincount(bin_, g, len(table)), np.bincount(bin_, h, len(table)), 2, ridge)
                table += step
                total += step[bin_]

        at = [np.searchsorted(e, c, side="right") for e, c in zip(model.coarse_edges, x.T)]

        def pair_tree(i: int, j: int) -> tuple[np.ndarray, np.ndarray, float]:
            shape = len(model.coarse_edges[i]) + 1, len(model.coarse_edges[j]) + 1
            cell, (g, h) = at[i] * shape[1] + at[j], errors()
            grid = lambda v: np.bincount(cell, v, shape[0] * shape[1]).reshape(shape)
            step, gain = _tree_2d(grid(g), grid(h), ridge)
            return cell, step, gain

        ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -pair_tree(*p)[2])[:n_pairs]
        model.pairs = [(i, j, np.zeros((len(model.coarse_edges[i]) + 1, len(model.coarse_edges[j]) + 1))) for i, j in ranked]
        for _ in range(pair_rounds):
            for i, j, table in model.pairs:
                cell, step, _ = pair_tree(i, j)
                table += rate * step
                total += rate * step.ravel()[cell]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every row of features."""
        total = np.full(len(x), self.intercept)
        for e, table, column in zip(self.edges, self.tables, x.T):
            total += table[np.searchsorted(e, column, side="right")]
        for i, j, table in self.pairs:
            total += table[tuple(np.searchsorted(self.coarse_edges[k], x[:, k], side="right") for k in (i, j))]
        return 1 / (1 + np.exp(-total))


def is_held_out() -> Column:
    """A third of the documents, by a checksum of the id, never trains the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality_model(features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """The model of ``labels`` (doc_id, quality) on ``features``, from at most ``max_rows``
    labelled rows that aren't held out.  Null labels don't count; of several labels of one
    document the smallest does."""
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = features.filter(~is_held_out()).join(known, "doc_id")
    rows = first_by_hash(labelled, max_rows, "doc_id").select("features", "quality").toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return AdditiveModel.fit(x, rows["quality"].to_numpy(float))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher is better) and ``predicted`` (1 from a score of one half).

    Only the text is scored.  Null and empty texts get the score of an empty text; repeated
    rows repeat; an empty table gives an empty result.
    """
    features = saved(text_features(docs), "quality_features")
    model = fit_quality_model(features, labels, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], names=["doc_id", "score"])

    return features.mapInArrow(run, "doc_id bigint, score double").select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def accepted_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text scores one half or more, with all their columns.

    Texts are scored where they are read, so none is shuffled.  Null and empty texts are
    judged like any other.
    """
    model = fit_quality_model(saved(text_features(docs), "quality_features"), labels, max_rows)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.concatenate([_block_features(data, offsets) for _, data, offsets in blocks(batch.column(text))])
            yield batch.filter(pa.array(model.score(values) >= 0.5))

    return map_batches(docs, run, docs.schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
