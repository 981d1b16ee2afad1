"""Many small Parquet tables, one per value of a column, written at once.

Spark's partitioned writer spends far more time on a folder's set-up and commit than on a few dozen
rows.  Here tasks write the files themselves, several to a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What Spark escapes in the folder names of a partitioned table.
SPECIAL = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """The rows of each value, which come one after the other, without the value (the first column).
    Empty text shares the table of null, as in Spark, and is next to it in order."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column(0)), 0
        rows = batch.select(batch.schema.names[1:])
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value or None, rows.slice(start, end - start)
            start = end


def _write(folder: str, column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task that runs again replaces its files, and a file gets its name when it is whole."""
    store, root = fs.FileSystem.from_uri(folder)
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.parquet"
    for value, pieces in groupby(_runs(batches), itemgetter(0)):
        table = f"{root}/{column}={SPECIAL.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else NO_VALUE}"
        store.create_dir(table)
        unfinished = f"{table}/_{task.taskAttemptId()}"
        _, first = next(pieces)
        with pq.ParquetWriter(unfinished, first.schema, filesystem=store, store_schema=False) as out:
            out.write_batch(first)
            for _, piece in pieces:
                out.write_batch(piece)
        store.move(unfinished, f"{table}/{name}")
    yield from ()


def write_tables(rows: DataFrame, column: str, folder: str, beside: DataFrame) -> None:
    """Write ``rows`` like ``rows.write.mode("overwrite").partitionBy(column).parquet(folder)``.

    The rows of a value that has very many are shared by several tasks.  ``beside`` is a table that was
    read from the same parent folder; its files tell which store Spark writes to.  Stores that Arrow doesn't
    know get the files from Spark's writer.  If the job fails, tables that it finished stay.
    """
    dealt = rows.hint("rebalance", F.col(column))
    parent = beside.inputFiles()[0].rsplit("/", 2)[0]
    uri = f"{parent}/{folder.rstrip('/').rsplit('/', 1)[-1]}"
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, NotImplementedError):
        dealt.write.mode("overwrite").partitionBy(column).parquet(folder)
        return
    rows.limit(0).write.mode("overwrite").partitionBy(column).parquet(folder)  # replaces an earlier table
    ordered = dealt.select(column, *[c for c in rows.columns if c != column]).sortWithinPartitions(column)
    ordered.mapInArrow(lambda batches: _write(uri, column, batches), "written string").write.format("noop").mode("overwrite").save()
