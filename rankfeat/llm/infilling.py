r"""Fill-in-the-middle training texts.

A text is cut at two random places, and its parts are put in an order in which a model that
reads from left to right sees what stands before and after a gap, and then what fills it.

One match does the cutting: with ``n`` characters counted and cuts ``a`` and ``b`` drawn, the
row's own pattern ``\A(.{a}+)(.{b-a}+)(.*+)`` takes exactly the prefix, the middle and the
suffix.  Its quantifiers are possessive, so matching never goes back and takes time in
proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfeat.llm.columns import free_names, quoted
from rankfeat.llm.storage import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

# Characters are counted by the thousand first: a match costs far more memory than a character.
_COUNTED_TOGETHER = 1000

_ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


def characters(text: Column) -> Column:
    """The number of code points of ``text``."""
    thousands = F.regexp_count(text, F.lit(f"(?s).{{{_COUNTED_TOGETHER}}}+")).cast("bigint") * _COUNTED_TOGETHER
    rest = F.substr(text, (thousands + 1).cast("int"))
    return thousands + F.regexp_count(rest, F.lit("(?s)."))


def drawn_number(key: Column, place: int) -> Column:
    """The ``place``-th (from 0) unsigned 32-bit number drawn for a hexadecimal digest."""
    return F.conv(F.substring(key, 8 * place + 1, 8), 16, 10).cast("bigint")


def with_infilling(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``docs`` (doc_id, text) with the training text as ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    (the text as it is); ``n`` is the text's length, ``prefix_chars`` and ``middle_chars`` those
    of its parts, null for plain texts.  Columns of these names are replaced.

    The draws depend on ``seed`` and doc_id alone, so repeated rows get equal outputs.  A null
    doc_id draws like an empty one.  Null texts count as empty; empty texts, and texts that
    contain one of the marks, stay plain.
    """
    kept = [c for c in docs.columns if c.lower() not in _ADDED]
    text, key, first, second = free_names([*kept, *_ADDED], "whole", "key", "first", "second")
    c = F.col
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(c("doc_id").cast("string"), F.lit("")))
    rows = docs.select(
        *map(quoted, kept), F.coalesce("text", F.lit("")).alias(text), F.sha2(seeded.cast("binary"), 256).alias(key)
    )
    rows = rows.select("*", characters(c(text)).alias("n"))
    cuts = [drawn_number(c(key), i) % (c("n") + 1) for i in (0, 1)]
    marked = c(text).contains(PREFIX) | c(text).contains(SUFFIX) | c(text).contains(MIDDLE)
    form = (
        F.when((c("n") == 0) | marked | (drawn_number(c(key), 2) % 100 >= 100 - plain_percent), "plain")
        .when(drawn_number(c(key), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    rows = rows.select("*", F.least(*cuts).alias(first), F.greatest(*cuts).alias(second), form.alias("form"))
    pattern = F.concat(F.lit(r"(?s)\A(.{"), c(first), F.lit("}+)(.{"), c(second) - c(first), F.lit("}+)(.*+)"))
    order = F.when(c("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    cut = c("form") != "plain"
    return rows.select(
        *map(quoted, kept), "n", "form",
        F.when(cut, c(first)).alias("prefix_chars"),
        F.when(cut, c(second) - c(first)).alias("middle_chars"),
        F.when(cut, F.regexp_replace(c(text), pattern, order)).otherwise(c(text)).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a training text and its form."""
    parts = "(?s)\\A{}(.*?){}(.*?){}(.*+)"
    return (
        F.when(form == "psm", F.regexp_replace(output, F.lit(parts.format(PREFIX, SUFFIX, MIDDLE)), F.lit("$1$3$2")))
        .when(form == "spm", F.regexp_replace(output, F.lit(parts.format(SUFFIX, PREFIX, MIDDLE)), F.lit("$2$3$1")))
        .otherwise(output)
    )


def infill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form and cuts of every document's training text, with digests of that text and of the
    original rebuilt from it."""
    rows = with_infilling(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
