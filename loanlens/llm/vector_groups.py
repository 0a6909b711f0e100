"""Near-duplicate groups of embedding vectors by sorted projection passes.

A pass gives every vector a code of random sign hashes, sorts by label and
code, and compares each vector with the next few. Vectors at a small angle
share most hashes, so they stand close in many of the passes. Hashes are taken
around the label's mean vector.

Passes run on two levels. The outer ones order the whole table and deal it, in
that order, to tasks. Each task makes many inner passes over the vectors it
holds, which moves no data. So few outer passes are needed, and their number
grows slowly with the table. The links of all passes make groups; inside a
group every pair is then compared to count links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import connected_components, runs
from loanlens.session import materialize
from loanlens.sources.tables import bounded_broadcast

HASHES = 62        # sign hashes in a code
TILE_ROWS = 8192   # vectors of a group that are compared with each other in one step
STEP_ROWS = 1024   # vectors whose comparisons are held at once
WINDOW = 64        # following vectors that each one is compared with
TASK_ROWS = 16_384, 65_536  # fewest and most vectors that a pass deals to a task
TASKS = 16         # tasks that a table is dealt to before they grow
# Share of the links exactly at the threshold that the passes are planned to find; closer pairs are found more often.
FOUND_SHARE = 0.995
# Share of them that a task's own passes are planned to find, where other deals of the vectors follow.
TASK_SHARE = 0.95
# A mean vector that holds a larger part of its label's vectors is planned for as if it held this part.
MOST_SHARED = 0.72
CENTRES = 100_000  # labels whose mean vectors may be broadcast
NO_KEY = 1 << 62   # numbers from here on stand for vectors whose rows have no key


def _rows(column, width: int) -> np.ndarray:
    """Vectors in double precision; a short vector counts as zero in its missing places."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _unit_rows(column, width: int) -> np.ndarray:
    """Vectors of length one."""
    rows = _rows(column, width)
    # Scaling by the largest component first keeps squares of extreme values finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable_vectors(df: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Distinct vectors that can be compared: ``label``, ``vector``, smallest key ``id`` and number of ``copies``.

    Left out are rows without label, and vectors that are missing, all zero or
    have missing or non-finite components.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.where(F.col(label).isNotNull() & good & F.exists(vector, lambda x: x != 0))
            .groupBy(F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
            .agg(F.min(F.col(key).cast("long")).alias("id"), F.count("*").alias("copies"))
            .withColumn("id", F.coalesce("id", F.lit(NO_KEY) + F.pmod(F.xxhash64("label", "vector"), F.lit(NO_KEY)))))


def label_centres(vectors: DataFrame, width: int) -> DataFrame:
    """Mean unit vector (``centre``) and number of vectors (``n``) of each label."""
    def add_up(batches):
        for batch in batches:
            if batch.num_rows:
                labels, place = np.unique(batch.column(0).to_numpy(), return_inverse=True)
                totals = np.zeros((len(labels), width))
                np.add.at(totals, place, _unit_rows(batch.column(1), width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels), pa.array(np.bincount(place)), pa.array(totals.tolist())], ["label", "n", "total"])

    parts = vectors.select("label", "vector").mapInArrow(add_up, "label long, n long, total array<double>")
    means = parts.select("label", "n", F.posexplode("total")).groupBy("label", "pos").agg(
        F.sum("n").alias("n"), (F.sum("col") / F.sum("n")).alias("mean"))
    return means.groupBy("label").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "mean"))).alias("at")
                                      ).select("label", "n", F.col("at")["mean"].alias("centre"))


def chance_together(bits: float, shared: float, threshold: float) -> float:
    """Chance that two vectors at the threshold agree in ``bits`` hashes, taken around a mean of squared length ``shared``."""
    shared = min(shared, MOST_SHARED)
    angle = math.acos(max(-1.0, min(1.0, (threshold - shared) / (1 - shared))))
    return (1 - angle / math.pi) ** max(0.0, bits)


def repeats(chance: float, share: float) -> int:
    """Tries after which ``share`` of the links are found, each with ``chance`` in one try."""
    return 1 if chance >= share else math.ceil(math.log(1 - share) / math.log(1 - chance))


def passes_needed(n: int, shared: float, threshold: float, window: int = WINDOW, share: float = FOUND_SHARE) -> int:
    """Passes that find ``share`` of the links among ``n`` vectors whose mean has the squared length ``shared``.

    Two vectors stand within the window if they agree in the first hashes, so
    many that no more than a window of vectors shares them.
    """
    return repeats(chance_together(math.log2(max(n, 1) / window), shared, threshold), share)


def deals_needed(n: int, rows: int, shared: float, threshold: float) -> int:
    """Outer passes for a label of ``n`` vectors, if each task holds ``rows``. A small label may be cut in two as well."""
    return repeats(TASK_SHARE * chance_together(math.log2(1 + 2 * n / rows), shared, threshold), FOUND_SHARE)


def pack_vectors(vectors: DataFrame, centres: DataFrame, width: int, deals: int, single: bool) -> DataFrame:
    """Each vector's ``label``, ``id``, its ``codes`` for all outer passes, and its components as bytes."""
    planes = np.random.default_rng(0).standard_normal((width, HASHES * deals))
    powers = 1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64)
    kind = "<f4" if single else "<f8"

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                bits = (_unit_rows(batch.column(2), width) - _rows(batch.column(3), width)) @ planes > 0
                codes = bits.reshape(-1, deals, HASHES) @ powers
                data = _rows(batch.column(2), width).astype(kind)
                ends = np.arange(len(data) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.ListArray.from_arrays(ends * deals, codes.ravel()),
                     pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends * data[:1].nbytes), pa.py_buffer(data)])],
                    ["label", "id", "codes", "data"])

    return vectors.join(centres, "label").select("label", "id", "vector", "centre").mapInArrow(
        pack, "label long, id long, codes array<long>, data binary")


def join_rows(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows ``a`` and ``b``. ``root`` holds each row's first group member and is changed."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def link_rows(labels: np.ndarray, unit: np.ndarray, threshold: float, window: int, share: float, seed: int) -> np.ndarray:
    """First member of each row's group, by sorted passes over rows that one task holds."""
    rows, width = unit.shape
    root = np.arange(rows)
    names, place, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    by_label = np.argsort(place, kind="stable")
    centres = np.add.reduceat(unit[by_label], np.cumsum(sizes) - sizes) / sizes[:, None]
    large = sizes > window
    passes = passes_needed(sizes.max(), (centres[large] ** 2).sum(axis=1).max(), threshold, window, share) if large.any() else 1
    # Single precision picks the pairs; those too near the threshold for it are compared again in double precision.
    small, doubt = unit.astype(np.float32), 2e-7 * (width + 4)
    hashes = min(HASHES, math.ceil(math.log2(rows + 1)) + 4)
    random = np.random.default_rng(seed)
    later = np.triu(np.ones((window, 2 * window), bool), 1)
    for _ in range(passes):
        planes = random.standard_normal((width, hashes)).astype(np.float32)
        bits = small @ planes > (centres.astype(np.float32) @ planes)[place]
        order = np.lexsort((bits @ (1 << np.arange(hashes - 1, -1, -1, dtype=np.int64)), place))
        # Rows are cut into windows; each is compared with itself and the next. Empty places at the end have no label.
        full = -(-rows // window) * window + window
        ordered, own = np.zeros((full, width), np.float32), np.full(full, -1)
        ordered[:rows], own[:rows] = small[order], place[order]
        for start in range(0, full - window, STEP_ROWS // window * window or window):
            count = min(STEP_ROWS // window or 1, (full - window - start) // window)
            left = ordered[start:start + count * window].reshape(count, window, width)
            right = np.lib.stride_tricks.sliding_window_view(
                ordered[start:start + (count + 1) * window], 2 * window, axis=0)[::window]
            cosines = left @ right
            block, x, y = np.nonzero((cosines >= threshold - doubt) & later)
            close = cosines[block, x, y]
            x, y = start + block * window + x, start + block * window + y
            same = (own[x] == own[y]) & (own[y] >= 0)
            x, y, close = order[x[same]], order[y[same]], close[same]
            apart = root[x] != root[y]
            x, y, close = x[apart], y[apart], close[apart]
            sure = close >= threshold + doubt
            unsure = np.flatnonzero(~sure)
            sure[unsure] = np.einsum("ij,ij->i", unit[x[unsure]], unit[y[unsure]]) >= threshold
            join_rows(root, x[sure], y[sure])
    return root


def pass_links(packed: DataFrame, parts: int, width: int, single: bool, threshold: float, turn: int, window: int) -> DataFrame:
    """Links between vectors that one outer pass deals to the same task: each vector with the smallest id of its group."""
    share = FOUND_SHARE if parts == 1 else TASK_SHARE
    kind = "<f4" if single else "<f8"

    def compare(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= 2 * TASK_ROWS[1]:  # far more than dealt by plan
                yield links(pa.Table.from_batches(held))
                held, count = [], 0
        if count:
            yield links(pa.Table.from_batches(held))

    def links(table):
        table = table.sort_by("id")  # so that a group's first row has its smallest id
        ids = table["id"].to_numpy()
        data = np.frombuffer(b"".join(table["data"].to_pylist()), kind).reshape(-1, width).astype(np.float64)
        data /= np.abs(data).max(axis=1, keepdims=True)
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        first = ids[link_rows(table["label"].to_numpy(), data, threshold, window, share, turn)]
        linked = first != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(first[linked])], ["a", "b"])

    code = F.get("codes", F.lit(turn)).alias("code")
    return (packed.select("label", code, "id", "data").repartitionByRange(parts, "label", "code", "id")
            .select("label", "id", "data").mapInArrow(compare, "a long, b long"))


def count_links(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links of each vector with the others of its group (``id``, ``links``), copies counted.

    Groups above one tile are dealt to tiles, and each pair of tiles is
    compared by itself, so a task never holds a whole large group.
    """
    tiles = F.ceil(F.col("size") / TILE_ROWS)
    tile = F.pmod(F.xxhash64("id"), tiles)
    sized = members.join(members.groupBy("component").agg(F.count("*").alias("size")), "component")
    pairs = sized.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))

    def compare(batches):
        for group in runs(batches, 3):
            unit, ids, copies = _unit_rows(group["vector"], width), group["id"].to_numpy(), group["copies"].to_numpy()
            tile_, low = group["tile"].to_numpy(), group["low"][0].as_py()
            same = low == group["high"][0].as_py()
            mine = np.arange(len(ids)) if same else np.flatnonzero(tile_ == low)
            others = mine if same else np.flatnonzero(tile_ != low)
            links = np.zeros(len(ids), np.int64)
            single = (copies == 1).all()
            for start in range(0, len(mine), STEP_ROWS):
                rows = mine[start:start + STEP_ROWS]
                near = unit[rows] @ unit[others].T >= threshold
                if same:
                    near[np.arange(len(rows)), start + np.arange(len(rows))] = False
                else:
                    links[others] += near.sum(axis=0) if single else copies[rows] @ near
                links[rows] += near.sum(axis=1) if single else near @ copies[others]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "links"])

    return (pairs.select("component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                         "tile", "id", "copies", "vector")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))


def near_vector_groups(df: DataFrame, key: str, vector: str, label: str, threshold: float = 0.93,
                       passes: int | None = None, window: int = WINDOW) -> DataFrame:
    """Group vectors of equal label that are linked by cosines of at least ``threshold``.

    Returns ``key``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest key of the group) and ``kept`` (whether the row names its group).
    Vectors that cannot be compared are groups of their own without links.
    Equal vectors are compared once and count as linked. ``passes``, the outer
    ones, are planned from the labels' sizes unless given; inside a group no link is missed. A
    group of rows that all lack a key has none as ``component_id``.
    """
    spark = df.sparkSession
    vectors = materialize(spark, comparable_vectors(df, key, vector, label), "distinct_vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    centres = materialize(spark, label_centres(vectors, width), "label_centres")
    total = centres.agg(F.sum("n")).first()[0] or 0
    task_rows = min(max(total // TASKS, TASK_ROWS[0]), TASK_ROWS[1])
    parts = max(1, -(-total // task_rows))
    if passes is None and parts == 1:
        passes = 1
    elif passes is None:
        # Labels of like size and spread need equally many passes, so few different cases come back.
        shared = F.round(F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x), 2)
        cases = centres.select(F.ceil(F.log2("n") * 4).alias("size"), shared.alias("shared")).distinct().collect()
        passes = max(deals_needed(2 ** (case["size"] / 4), task_rows, case["shared"], threshold) for case in cases)
    single = df.schema[vector].dataType.elementType.typeName() == "float"
    centres = bounded_broadcast(centres.select("label", "centre"), CENTRES)
    packed = materialize(spark, pack_vectors(vectors, centres, width, passes, single), "packed_vectors")
    links = spark.createDataFrame([], "a long, b long")
    for turn in range(passes):
        found = materialize(spark, pass_links(packed, parts, width, single, threshold, turn, window), "vector_links")
        links = links.unionAll(found)
    components = connected_components(links, "vector_components")
    counted = count_links(vectors.join(components, vectors["id"] == components["node"]).drop("node"), width, threshold)
    groups = (vectors.join(components, vectors["id"] == components["node"], "left").join(counted, "id", "left")
              .select("label", "vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    groups = groups.withColumn("component_id", F.when(F.col("component_id") < NO_KEY, F.col("component_id")))
    rows = df.select(F.col(key).cast("long").alias(key), F.col(label).cast("long").alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"))
    # Rows are sorted by a hash first, since comparing whole vectors is slow.
    rows, groups = [table.withColumn("_hash", F.xxhash64("label", "vector")) for table in (rows, groups)]
    return rows.join(groups, ["_hash", "label", "vector"], "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", key).alias("component_id"),
        F.coalesce("component_id", key).eqNullSafe(F.col(key)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, compared inside its label."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return near_vector_groups(rows, "vec_id", "embedding", "label")
