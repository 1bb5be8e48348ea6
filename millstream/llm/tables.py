"""Reading corpus tables and cutting long lineages."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millstream.sources.tables import table_path
from millstream.sources.workspace import scratch_path


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables``."""
    return spark.read.parquet(table_path(tables, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared checkpoint folder.

    Later jobs read the files, so a lost executor repeats no earlier work. Compressed
    columns take a fraction of the room of a plain checkpoint.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back() -> None:
    """Returns freed memory to the system, which Arrow and the C library otherwise keep."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``function`` for ``mapInArrow``, giving memory back to the system at the end of each task.

    Python workers outlive their tasks; what they hold on to is missing in later stages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            give_back()

    return run


def task_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of ``task``, whose rows follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch.column("task").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and held[0].column("task")[0].as_py() != tasks[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
