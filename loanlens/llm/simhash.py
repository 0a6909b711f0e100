"""SimHash fingerprints of texts and groups of near-equal ones.

Two fingerprints that differ in at most 2r bits have a common neighbour within
r bits of each. So every fingerprint is sent to all values within half the
radius, and near ones meet there: no comparison of all pairs, and at most as
many fingerprints in a meeting point as it has neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, connected_components, read_documents, text_bytes
from loanlens.session import materialize

BITS = 64
# Shingle hashes whose bits are counted at once.
COUNTED_HASHES = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the hashed word shingles, A-Z in lower case; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    # One sequence of words for each place in the shingle; zip stops at the shortest.
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(part, 42) for part in parts), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), COUNTED_HASHES):
        block = hashes[low:low + COUNTED_HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(df: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (a long with the same 64 bits) of each row."""
    def out(batches):
        for batch in batches:
            found = [fingerprint(value, shingle) for value in binary_list(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["key", "fingerprint"])

    return df.select(F.col(key).cast("long").alias("key"), text_bytes(text).alias("text")).mapInArrow(
        out, "key long, fingerprint long").withColumnRenamed("key", key)


def fingerprint_column(text: str, shingle: int) -> F.Column:
    """The fingerprint that ``with_fingerprints`` gives, as a column beside others."""
    prints = F.arrow_udf(lambda texts: pa.array(np.array(
        [fingerprint(value, shingle) for value in binary_list(texts)], np.uint64).view(np.int64)), "long")
    return prints(text_bytes(text))


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits into the same groups.

    Each member of a meeting point is linked with the smallest one there. Both
    lie within half the radius of that point, hence within the radius of each
    other, and the difference is checked bit by bit. Every pair within the
    radius shares a point, so no group falls apart. The radius must be even.
    """
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be even, so that it has a middle")
    flips = [sum(1 << bit for bit in bits) for n in range(radius // 2 + 1) for bits in combinations(range(BITS), n)]
    masks = F.lit(np.array(flips, np.uint64).view(np.int64).tolist())
    meeting = (fingerprints.select("fingerprint").distinct()
               .select("fingerprint", F.explode(masks).alias("mask"))
               .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point")))
    least = F.first("fingerprint").over(Window.partitionBy("point").orderBy("fingerprint"))
    return (meeting.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))


def near_duplicate_groups(df: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``key``, ``fingerprint``, ``component_id``, the smallest key of the
    group, and ``kept``, whether the row stands for its group; only rows equal in
    key and fingerprint do so together. Missing and empty texts share the
    fingerprint 0. Rows without a key get a group like any other, but never name
    it unless no member has one.
    """
    spark = df.sparkSession
    prints = materialize(spark, with_fingerprints(df, key, text, shingle), "fingerprints")
    members = connected_components(near_links(prints, radius), "fingerprint_links")
    groups = prints.groupBy("fingerprint").agg(F.min(key).alias("least")).join(
        members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = F.min(F.struct(F.col("least").isNull(), "least", "fingerprint"))
    named = groups.groupBy("component").agg(first.alias("first")).select(
        "component", F.col("first.least").alias("component_id"), F.col("first.fingerprint").alias("stands"))
    return prints.join(groups.join(named, "component").select("fingerprint", "component_id", "stands"), "fingerprint").select(
        key, "fingerprint", "component_id",
        (F.col(key).eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("stands"))).alias("kept"))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most 2 bits apart."""
    found = near_duplicate_groups(read_documents(spark, data_dir), "doc_id", "text", shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
