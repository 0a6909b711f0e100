"""Shared pieces of the corpus operators: table reads, row numbering and connected components."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def new_name(df: DataFrame, name: str) -> str:
    """``name`` for a column to add, with underscores behind it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(column: str, divisor: int) -> F.Column:
    """crc32 of the id's decimal text modulo ``divisor``; rows without an id count as remainder 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))


def text_bytes(column: str = "text") -> F.Column:
    """The text's UTF-8 bytes; a missing text reads as an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def binary_list(column: pa.Array) -> list[bytes]:
    """Arrow binary values as Python bytes, a null as empty bytes."""
    return [value or b"" for value in column.to_pylist()]


def kept_in_worker[T](name: str, build: Callable[[], T]) -> T:
    """The object that ``build`` makes, made once for all tasks that a worker process runs.

    It hangs on the process itself, not on this library, which executors need not have.
    """
    kept = sys.modules.setdefault("_kept_between_tasks", ModuleType("_kept_between_tasks")).__dict__
    if name not in kept:
        kept[name] = build()
    return kept[name]


def runs(batches, keys: int):
    """Tables of consecutive rows that are equal in the first ``keys`` (integer) columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        starts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if held and any(held[0].column(i)[0].as_py() != values[i, 0] for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(starts[:-1], starts[1:]):
            if low:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def with_row_numbers(df: DataFrame, order: list[str], name: str, column: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of ``order``, in a new ``column``.

    Rows are range partitioned, sorted inside their partition and written once,
    so a lost executor cannot number them differently on a second run. Only the
    row count of each partition is gathered to turn positions into numbers.
    """
    spark = df.sparkSession
    placed = materialize(spark, df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")), name)
    counts = {row["_part"]: row["count"] for row in placed.groupBy("_part").count().collect()}
    starts, total = [], 0
    for part in sorted(counts):
        starts.append((part, total))
        total += counts[part]
    offsets = spark.createDataFrame(starts, "_part int, _start long")
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(column, F.col("_start") + F.col("_place"))
            .drop("_part", "_place", "_start"))


class Forest:
    """Union-find over integer ids; each tree's root is its smallest id."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        top = node
        while (above := parent.get(top, top)) != top:
            top = above
        while node != top:
            parent[node], node = top, parent.get(node, node)
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> pa.RecordBatch:
        """Each non-root id with its root."""
        nodes = list(self.parent)
        roots = [self.root(node) for node in nodes]
        a, b = np.array(nodes, np.int64), np.array(roots, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


# Links that a task holds in memory at once while it shortens them to trees.
FOREST_LINKS = 1_000_000


def _shorten(batches):
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
        if len(forest.parent) > FOREST_LINKS:
            yield forest.links()
            forest = Forest()
    yield forest.links()


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``node`` and ``component``.

    ``links`` has two long columns ``a`` and ``b``; ids without links, and ids
    linked only to themselves, are left out, so callers read a missing node as
    its own component. Each task first shortens its links to trees. Then every
    id's larger neighbours, and afterwards its smaller ones, are linked to the
    smallest neighbour, until nothing changes; each turn aggregates before it
    joins, and writes its links to the shared folder.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.where("a <> b").mapInArrow(_shorten, "a long, b long").distinct(), name)
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(spark, least.select("a", F.col("least").alias("b")).unionAll(small).distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            roots = edges.select(F.col("b").alias("a"), "b").distinct()
            return edges.unionAll(roots).toDF("node", "component")
        before = now
