"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when the sets of their n-grams overlap enough.  Candidates come from
prefix filtering: with the n-grams of every set in one global order, rare ones first, two
similar sets share one within a short prefix.  Pairs that meet there are cut further by
length, by the position where they meet, and by a bound on the difference of what follows;
the survivors are verified once, on the sets themselves.

Documents with equal sets are one node.  Large groups of similar documents don't make all
their pairs: first every document of a shared prefix n-gram is compared with one leader, and
after that only pairs whose documents aren't connected yet.  Links between documents that are
already connected can't change a group, so the groups are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfeat.llm.columns import free_names
from rankfeat.llm.components import connected_components
from rankfeat.llm.storage import read_table, saved
from rankfeat.llm.text_arrays import blocks, folded, mixed, shingle_hashes

# N-grams known to be common: at most so many, the most frequent ones.  They only shape the
# global order, so a shorter list costs time and changes no result.
MAX_COMMON = 262_144
_COUNTED_TOGETHER = 1 << 20
_PARITY_WORDS = 4

# Sets from this size on also carry how many tokens fall in each of 256 parts.
LONG_SET = 800


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams over all documents and their counts, sorted by hash; each
    task reports those that repeat among every million or so."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], names=["shingle", "n"])

        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                held.append(shingle_hashes(data, offsets, width)[0])
                if sum(map(len, held)) >= _COUNTED_TOGETHER:
                    yield repeated()
        yield repeated()

    counted = saved(docs.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")), "shingle_counts")
    # Counts by eighths of a power of two tell from which count on all n-grams fit.
    level = F.floor(F.log2("n") * 8)
    least = None
    fitting = MAX_COMMON
    for row in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        fitting -= row["count"]
        if fitting < 0:
            break
        least = row["level"]
    top = counted.filter(level >= least if least is not None else F.lit(False)).toPandas()
    hashes = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["n"].to_numpy(np.int64)[order]


def _ordered_sets(texts: pa.Array, width: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams: those not known as common by hash, then the others from
    rare to frequent."""
    known, counts = common
    for _, data, offsets in blocks(texts):
        shingles, first = shingle_hashes(data, offsets, width)
        for a, b in zip(first[:-1], first[1:]):
            found = np.unique(shingles[a:b])
            if len(known) and len(found):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                often = known[at] == found
                if often.any():
                    frequent = found[often][np.argsort(counts[at[often]], kind="stable")]
                    found = np.concatenate([found[~often], frequent])
            yield found


def _part_counts(tokens: np.ndarray) -> np.ndarray:
    """How many tokens fall in each of 256 parts.  Two sets differ in at least as many tokens
    as these counts differ, and as parts in which one count is even and the other odd."""
    return np.bincount((tokens >> np.uint64(17)).astype(np.int64) % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).view(np.int64)))


def _signatures(docs: DataFrame, width: int, percent: int, common, whole: bool) -> DataFrame:
    """Per row: its set's node number, size, parities and (if it is long) counts by part, and
    the prefix or the whole set."""
    shared = docs.sparkSession.sparkContext.broadcast(common)  # MAX_COMMON entries at most
    names = ["doc_id", "text_hash", "node", "n", "s0", "s1", "s2", "s3", "counts", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sets = list(_ordered_sets(batch.column(2), width, shared.value))
            sizes = np.array([len(s) for s in sets])
            nodes = folded(mixed(np.concatenate([np.sort(s) for s in sets]) + np.uint64(1)), np.append(0, np.cumsum(sizes)))
            counts = [_part_counts(s) for s in sets]
            parities = np.packbits((np.stack(counts) % 2).astype(np.uint8), axis=1).view(np.int64)
            kept = sets if whole else [s[:len(s) - -(-len(s) * percent // 100) + 1] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(nodes.view(np.int64)), pa.array(sizes),
                    *(pa.array(np.ascontiguousarray(c)) for c in parities.T),
                    _lists([c if n >= LONG_SET else c[:0] for c, n in zip(counts, sizes)]),
                    _lists(kept),
                ],
                names=names,
            )

    kinds = ", ".join(f"{n} bigint" for n in names[1:-2])
    return docs.mapInArrow(run, docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ", 1) + f", {kinds}, counts array<bigint>, tokens array<bigint>")


def _can_link(percent: int) -> Column:
    """Length, position and difference filters for entries x and y that meet at a token.

    An overlap o links when percent * (nx + ny) <= (100 + percent) * o.
    """
    col = lambda side, name: F.col(f"{side}.{name}")
    total = col("x", "n") + col("y", "n")
    differ = sum((F.bit_count(col("x", s).bitwiseXOR(col("y", s))) for s in ("s1", "s2", "s3")), F.bit_count(col("x", "s0").bitwiseXOR(col("y", "s0"))))
    rest = F.least(col("x", "n") - col("x", "pos"), col("y", "n") - col("y", "pos"))
    return (
        (F.least(col("x", "n"), col("y", "n")) * 100 >= F.greatest(col("x", "n"), col("y", "n")) * percent)
        & (rest * (100 + percent) >= total * percent)
        & ((total - differ) * (100 + percent) >= total * (2 * percent))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    overlap = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - overlap
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(overlap * 100 >= union * percent).select("a", "b")


def _near_enough(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of long sets whose counts by part don't rule out a link, and all others."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("counts").alias(f"{name}_counts"))
    differ = F.expr("aggregate(zip_with(a_counts, b_counts, (p, q) -> abs(p - q)), 0L, (s, d) -> s + d)")
    total = F.col("a_n") + F.col("b_n")
    short = (F.size("a_counts") == 0) | (F.size("b_counts") == 0)
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter(short | ((total - differ) * (100 + percent) >= total * (2 * percent))).select("a", "b")
    )


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``text_hash``, ``n_shingles`` and the
    smallest (doc_id, text_hash) of its group as ``first``.

    A set holds a text's distinct runs of ``width`` words with A-Z in lower case; a shorter
    text has its whole sequence as its only entry.  Null texts and texts without words have
    no set and form a group with nothing.  Rows equal in doc_id and text are one document.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    common = common_shingles(docs, width)
    rows = saved(_signatures(texts, width, percent, common, whole=False), "shingle_prefixes")
    nodes = (
        rows.filter("n > 0").groupBy("node", "n", "s0", "s1", "s2", "s3")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("counts").alias("counts"), F.first("tokens").alias("tokens"))
    )
    entries = nodes.select(F.posexplode("tokens").alias("pos", "token"), "node")
    repeated = entries.groupBy("token").agg(F.count("*").alias("members")).filter("members > 1").select("token")
    firsts = saved(nodes.drop("tokens"), "shingle_nodes")
    met = saved(entries.join(repeated, "token").join(firsts.drop("first", "counts"), "node"), "shared_shingles")
    entry = F.struct("pos", "node", "n", "s0", "s1", "s2", "s3")
    pair = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")

    def sets_of(members: DataFrame) -> DataFrame:
        """The whole sets of some nodes, from the text of each one's first document."""
        key = F.xxhash64("doc_id", "text_hash")
        chosen = saved(members.join(firsts, "node").select(F.xxhash64("first.doc_id", "first.text_hash").alias("key")), "chosen_documents")
        found = texts.withColumn("key", key).join(chosen, "key", "left_semi").drop("key")
        return saved(_signatures(found, width, percent, common, whole=True).select("node", "tokens").dropDuplicates(["node"]), "shingle_sets")

    leaders = met.groupBy("token").agg(F.min(entry).alias("x"))
    led = met.select("token", entry.alias("y")).join(leaders, "token").filter(F.col("x.node") != F.col("y.node")).filter(_can_link(percent))
    led = saved(_near_enough(led.select(*pair).distinct(), firsts, percent), "pairs")
    sets = sets_of(_members(led))
    links = saved(_verified(led, sets, percent), "links")
    groups = connected_components(links)

    # What isn't connected yet: all pairs across groups that meet at a token.
    placed = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_tokens = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("token")
    placed = saved(placed.join(open_tokens, "token"), "open_shingles")
    x, y = placed.alias("x"), placed.alias("y")
    across = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.root") < F.col("y.root")) & _can_link(percent))
    across = across.select(*pair).distinct().join(led, ["a", "b"], "left_anti")
    across = saved(_near_enough(across, firsts, percent), "pairs")
    sets = sets.unionByName(sets_of(_members(across).join(sets, "node", "left_anti")))
    more = saved(_verified(across, sets, percent), "links")
    groups = saved(connected_components(links.unionByName(more)), "groups")

    group_first = groups.join(firsts, "node").groupBy("root").agg(F.min("first").alias("first"))
    node_first = firsts.join(groups, "node", "left").select("node", "root", F.col("first").alias("own"))
    node_first = node_first.join(group_first, "root", "left").select("node", F.coalesce("first", "own").alias("first"))
    alone = F.struct("doc_id", "text_hash")
    linked = rows.filter("n > 0").join(node_first, "node").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "first")
    return linked.unionByName(rows.filter("n = 0").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), alone.alias("first")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest
    doc_id.  Rows equal in doc_id and text stay or go together; a null doc_id is the smallest.
    Null texts and texts without words stay.  Other columns may have any name."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), width, percent)
    gone_id, gone_hash = free_names(docs.columns, "gone_id", "gone_hash")
    gone = groups.filter(F.col("first") != F.struct("doc_id", "text_hash")).select(F.col("doc_id").alias(gone_id), F.col("text_hash").alias(gone_hash)).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.xxhash64("text") == F.col(gone_hash)), "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by 90% equal three-word sets."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))
