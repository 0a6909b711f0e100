"""Exact de-duplication against a history of texts, through minimal perfect hashing.

The history keeps one slot for each distinct text: its full digest, the row
that stands for it and how often it occurred. A minimal perfect hash gives each
digest its slot, so an arriving text is found with one look and one comparison
of digests; what does not compare equal is new and is grouped by itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, id_remainder, read_documents, text_bytes
from loanlens.session import materialize

# Mean number of digests that share one hash function and one row of slots.
BUCKET_DIGESTS = 4096
# Mean number of arriving digests that are looked up in a bucket at once.
PART_DIGESTS = 65_536
# Mean number of digests placed by one seed.
SEED_DIGESTS = 4


def text_digest(text: bytes) -> bytes:
    """SHA-256 of the text with A-Z in lower case."""
    return hashlib.sha256(text.lower()).digest()


class PerfectHash:
    """Gives n distinct digests the slots 0 to n - 1.

    Digests are split into small groups; for each group, largest first, a seed
    is searched that moves all its members to free slots. The seeds are all
    that a lookup needs.
    """

    def __init__(self, slots: int, seeds: np.ndarray):
        self.slots, self.seeds = slots, seeds

    @staticmethod
    def _halves(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two numbers from the digest's bytes behind those that choose the bucket."""
        words = np.ascontiguousarray(digests).view("<u8")
        return words[:, 1], words[:, 2]

    @staticmethod
    def _slot(value: np.ndarray, seed: np.ndarray | int, slots: int) -> np.ndarray:
        x = value ^ (np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(slots)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """``digests``: distinct rows of 32 bytes."""
        slots = len(digests)
        seeds = np.zeros(slots // SEED_DIGESTS + 1, np.uint64)
        chooser, value = cls._halves(digests)
        group = (chooser % np.uint64(len(seeds))).astype(np.int64)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(seeds) + 1))
        free = np.ones(slots, bool)
        for g in np.argsort(bounds[:-1] - bounds[1:], kind="stable"):
            members = value[order[bounds[g]:bounds[g + 1]]]
            if not len(members):
                break
            tried = np.uint64(1)
            while True:  # many seeds at once: the last groups have few free slots left
                many = tried + np.arange(256, dtype=np.uint64)
                places = cls._slot(members[None, :], many[:, None], slots)
                good = free[places].all(axis=1)
                if len(members) > 1:
                    ranked = np.sort(places, axis=1)
                    good &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if good.any():
                    best = int(np.argmax(good))
                    seeds[g] = many[best]
                    free[places[best]] = False
                    break
                tried += np.uint64(256)
        return cls(slots, seeds)

    def slot(self, digests: np.ndarray) -> np.ndarray:
        chooser, value = self._halves(digests)
        return self._slot(value, self.seeds[(chooser % np.uint64(len(self.seeds))).astype(np.int64)], self.slots)


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(binary_list(column)), np.uint8).reshape(-1, 32)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("long"), F.lit(buckets))


def with_digests(df: DataFrame, key: str, text: str, arrived: F.Column) -> DataFrame:
    """``key``, ``arrived`` and the 32-byte ``digest`` of each row's text; a missing text counts as empty."""
    def out(batches):
        for batch in batches:
            digests = pa.array([text_digest(value) for value in binary_list(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), digests], ["key", "arrived", "digest"])

    return df.select(F.col(key).cast("long").alias("key"), arrived.alias("arrived"), text_bytes(text).alias("text")
                     ).mapInArrow(out, "key long, arrived boolean, digest binary")


def digest_column(text: str) -> F.Column:
    """The digest that ``with_digests`` gives, as a column beside others."""
    digests = F.arrow_udf(lambda texts: pa.array([text_digest(value) for value in binary_list(texts)], pa.binary()),
                          "binary")
    return digests(text_bytes(text))


def distinct_digests(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("digest").agg(F.max("key").alias("winner"), F.count("*").alias("copies"))


def build_history(distinct: DataFrame) -> DataFrame:
    """Index of distinct digests: for each bucket its hash seeds and, by slot, digests, winners and copies.

    Digests spread evenly, so the number of buckets keeps each one small.
    """
    distinct = materialize(distinct.sparkSession, distinct, "history_digests")
    buckets = distinct.count() // BUCKET_DIGESTS + 1

    def build(table: pa.Table) -> pa.Table:
        digests = _rows(table["digest"])
        hashed = PerfectHash.build(digests)
        order = np.argsort(hashed.slot(digests))
        by_slot = lambda name: pa.array([table[name].take(order).to_pylist()], pa.list_(pa.int64()))
        return pa.table({"bucket": table["bucket"][:1], "buckets": pa.array([buckets], pa.int64()),
                         "seeds": pa.array([hashed.seeds.tobytes()], pa.binary()),
                         "digests": pa.array([digests[order].tobytes()], pa.binary()),
                         "winners": by_slot("winner"), "copies": by_slot("copies")})

    built = distinct.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(
        build, "bucket long, buckets long, seeds binary, digests binary, winners array<long>, copies array<long>")
    return materialize(distinct.sparkSession, built, "history_index")


def add_arrivals(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Look distinct arriving digests up in the history and settle each text's winner and number of copies.

    An arrival whose slot holds the same digest joins that text; the others
    stand for themselves. Returns ``digest``, ``winner`` and ``copies`` for
    every text of either side. Where arrivals outnumber the history by far, or
    there is none, each bucket is settled in several parts by digest.
    """
    arrivals = materialize(arrivals.sparkSession, arrivals, "arrived_digests")
    first = history.select("buckets").first()
    buckets = first["buckets"] if first else 1
    parts = arrivals.count() // (buckets * PART_DIGESTS) + 1
    history = history.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def settle(new: pa.Table, old: pa.Table) -> pa.Table:
        digests, winners, copies = _rows(new["digest"]), new["winner"].to_pylist(), new["copies"].to_pylist()
        if old.num_rows:
            slots = np.frombuffer(old["digests"][0].as_py(), np.uint8).reshape(-1, 32)
            old_winners, old_copies = old["winners"][0].as_py(), old["copies"][0].as_py()
            own = np.ascontiguousarray(slots[:, -4:]).view(">u4")[:, 0] % parts == old["part"][0].as_py()
            at = PerfectHash(len(slots), np.frombuffer(old["seeds"][0].as_py(), np.uint64)).slot(digests)
            known = (slots[at] == digests).all(axis=1)
            for i in np.flatnonzero(known):
                slot = at[i]
                old_copies[slot] += copies[i]
                old_winners[slot] = max((w for w in (old_winners[slot], winners[i]) if w is not None), default=None)
            fresh = np.flatnonzero(~known)
            kept = np.flatnonzero(own)  # the bucket's other texts are told by its other parts
            digests = np.concatenate([slots[kept], digests[fresh]])
            winners = [old_winners[i] for i in kept] + [winners[i] for i in fresh]
            copies = [old_copies[i] for i in kept] + [copies[i] for i in fresh]
        return pa.table({"digest": pa.array([row.tobytes() for row in digests], pa.binary()),
                         "winner": pa.array(winners, pa.int64()), "copies": pa.array(copies, pa.int64())})

    part = F.conv(F.right(F.hex("digest"), F.lit(8)), 16, 10).cast("long") % parts
    return arrivals.withColumns({"bucket": _bucket(buckets), "part": part}).groupBy("bucket", "part").cogroup(
        history.groupBy("bucket", "part")).applyInArrow(settle, "digest binary, winner long, copies long")


def resolve_duplicates(df: DataFrame, key: str, text: str, arrived: F.Column) -> DataFrame:
    """Decide for every row of ``df`` which row of its text stays.

    Rows where ``arrived`` is false make up the history, the others are looked
    up in it. Of equal texts (A-Z and a-z alike) the row with the largest key
    stays. Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``. Rows that repeat a key stay or go together; a row without a key
    stays only where no equal text has one. Missing texts count as empty ones.
    """
    keyed = materialize(df.sparkSession, with_digests(df, key, text, arrived), "text_digests")
    history = build_history(distinct_digests(keyed.where("not arrived")))
    texts = add_arrivals(distinct_digests(keyed.where("arrived")), history)
    return keyed.join(texts, "digest").select(
        F.col("key").alias(key), F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("key").eqNullSafe(F.col("winner")).alias("kept"), "digest")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts.

    The table has no order of arrival, so a hash of the id says which half of
    it counts as history and which half is looked up.
    """
    found = resolve_duplicates(read_documents(spark, data_dir), "doc_id", "text", id_remainder("doc_id", 2) == 1)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
