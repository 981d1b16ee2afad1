"""From raw documents to token ids: the stages that prepare a training corpus.

Documents of poor quality go, repeated passages of lines are cut, one document of each group
of near copies stays, sources are mixed to their target weights, and what is left is encoded.
Each stage is written as Parquet and read again, so a lost executor never costs more than the
stage it works on.

All stages but the last keep the documents' columns, whatever others there are and whatever they
are called.  Null texts count as empty, null ids and sources are ordinary values, and repeated
rows stay or go together; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfeat.llm import bpe, lines, mixing, near_duplicates, quality
from rankfeat.llm.columns import quoted
from rankfeat.llm.storage import read_table, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, accepts."""
    return quality.accepted_documents(docs, read_table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; a document that consists of such
    passages only is a copy and goes."""
    kept = lines.without_repeated_lines(docs).filter("n_removed_lines = 0 or text != ''")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*map(quoted, docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80% equal five-word sets."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    return bpe.encode_documents(docs, vocabulary).select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("line deduplication", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
