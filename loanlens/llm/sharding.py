"""Reproducible shuffle of a table into shards, computed from row numbers alone.

A Feistel network with cycle walking permutes the numbers 0 to n - 1. A row's
place in the shuffle gives its shard and slot, and the inverse gives the row
in any slot, without storing or sorting the shuffle itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import new_name, read_documents, text_bytes, with_row_numbers

ROUNDS = 6


@dataclass(frozen=True)
class Shuffle:
    """A keyed permutation of the numbers 0 to ``rows`` - 1, dealt to ``shards`` in turn."""

    rows: int
    shards: int
    seed: int = 0

    @property
    def half_bits(self) -> int:
        return max(1, (max(self.rows - 1, 1).bit_length() + 1) // 2)

    def _mix(self, half: np.ndarray, turn: int) -> np.ndarray:
        x = half + np.uint64((self.seed * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % (1 << 64))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))) & np.uint64((1 << self.half_bits) - 1)

    def _pass(self, numbers: np.ndarray, backward: bool) -> np.ndarray:
        bits = np.uint64(self.half_bits)
        left, right = numbers >> bits, numbers & np.uint64((1 << self.half_bits) - 1)
        for turn in reversed(range(ROUNDS)) if backward else range(ROUNDS):
            if backward:
                left, right = right ^ self._mix(left, turn), left
            else:
                left, right = right, left ^ self._mix(right, turn)
        return (left << bits) | right

    def _walk(self, numbers: np.ndarray, backward: bool) -> np.ndarray:
        """Apply the network until every number is back in range; under four turns are expected."""
        out = self._pass(np.asarray(numbers).astype(np.uint64), backward)
        while (beyond := out >= self.rows).any():
            out[beyond] = self._pass(out[beyond], backward)
        return out.astype(np.int64)

    def place(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and slot of each row number."""
        place = self._walk(row_numbers, backward=False)
        return place % self.shards, place // self.shards

    def row_at(self, shard: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Row number in each slot of each shard."""
        return self._walk(np.asarray(slot) * self.shards + np.asarray(shard), backward=True)


def assign_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    Rows are numbered in the order of ``order``; rows equal in all those
    columns are interchangeable. An empty table stays empty. Columns of ``df``
    that are called ``shard`` or ``slot`` stay, and the added one gets an
    underscore behind its name.
    """
    number = new_name(df, "row_number")
    numbered = with_row_numbers(df, order, "numbered_rows", number)
    shuffle = Shuffle(numbered.count(), shards, seed)

    @F.pandas_udf("shard int, slot long")
    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in numbers:
            shard, slot = shuffle.place(batch.to_numpy())
            yield pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    return numbered.withColumn("_at", place(number)).select(
        "*", F.col("_at.shard").alias(new_name(df, "shard")), F.col("_at.slot").alias(new_name(df, "slot"))).drop("_at", number)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of equal row counts, in shuffled order.

    Only ids, sizes and checksums are moved; the texts stay where they are.
    """
    text = text_bytes()
    rows = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "size", "text_crc32"], 16, seed=7).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
