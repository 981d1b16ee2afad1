"""Column names that are safe beside whatever columns a caller's table has."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def quoted(name: str) -> str:
    """``name`` as a reference to one top-level column, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def free_names(taken: Iterable[str], *wanted: str) -> list[str]:
    """``wanted``, each with as many underscores in front as keep it apart from ``taken``;
    Spark compares names without case."""
    used = {c.lower() for c in taken}
    found = []
    for name in wanted:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        found.append(name)
    return found


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` for columns of any name, dots and all."""
    names = rows.columns
    numbered = lambda n: [f"c{i}" for i in range(n)]

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(b.rename_columns(names) for b in batches):
            yield batch.rename_columns(numbered(batch.num_columns))

    plain = T.StructType([T.StructField(n, f.dataType) for n, f in zip(numbered(len(schema)), schema)])
    return rows.toDF(*numbered(len(names))).mapInArrow(renamed, plain).toDF(*schema.names)
