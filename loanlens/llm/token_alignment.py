"""Alignment of two tokenizers over the same texts, and how well their tokens correspond.

Both tokenizers cut a text's bytes into intervals. All intervals are sorted by
start while the largest end so far is kept; where the next start reaches it,
both tokenizers end a token and a new group begins. Inside a group, each token
is expanded to those of the other side that it overlaps. Token pairs that end
together are links; how often a pair is linked in the whole corpus tells which
token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, kept_in_worker, read_documents, text_bytes
from loanlens.session import materialize

# Text that is aligned in one go; a longer single text is aligned whole.
CHUNK_BYTES = 1 << 20
# Stretches of text whose alignment a worker process keeps.
KEPT_STRETCHES = 300_000
# Stretches that are encoded as one text.
TOGETHER = 4096
# Pairs with at least this share of all links are at most so many, so they may be broadcast.
FREQUENT_PAIRS = 1_000_000


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary: ids of texts and the bytes of every id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # Printable Latin-1 characters stand for their own byte, the other bytes for characters from 256 on.
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in own}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(own))}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokenizer:
    """A SentencePiece model that adds a space before each text: ids of texts and the bytes of every id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in zip(ids, pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Side:
    """Tokens of one tokenizer over texts laid end to end: ids and byte ranges."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, sizes: np.ndarray) -> "Side":
        ends = np.cumsum(sizes[ids])
        return Side(ids, ends - sizes[ids], ends)


def group_numbers(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of each side, counted from 0 over all texts."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups[:len(a.ids)], groups[len(a.ids):]


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all token pairs that share a byte."""
    first = np.searchsorted(b.ends, a.starts, "right")
    counts = np.searchsorted(b.starts, a.ends, "left") - first
    left = np.repeat(np.arange(len(a.ids)), counts)
    within = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
    return left, first[left] + within


# Text up to the next space that follows a letter or sign. Neither tokenizer joins such a space to what stands before.
STRETCH = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*|\s+")


def stretches(text: str) -> list[str]:
    """Cut a text, with a space put before it, where both tokenizers are sure to end a token."""
    found = STRETCH.findall(" " + text)
    if len(found) > 1 and found[-1].isspace():
        found[-2:] = [found[-2] + found[-1]]
    return found


def can_be_joined(stretch: str) -> bool:
    """Whether the stretch and its neighbours get the same tokens when they are encoded as one text.

    Only one space may stand before its first sign and none behind its last one,
    since runs of spaces become tokens of their own.
    """
    return not stretch[1:2].isspace() and not stretch[-1].isspace() and "▁" not in stretch


class Aligner:
    """Aligns two tokenizers over lists of texts; each different stretch of text is aligned once."""

    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.sizes = [np.array([len(token) for token in side.bytes], np.int64) for side in (a, b)]
        # Every id as text with the sign behind it: the next id follows, or the other side's, or the next group's.
        self.most = max(map(len, self.sizes))
        self.words = [f"{i}{sign}" for sign in ",|;" for i in range(self.most)]
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # ids of a stretch as text, or None where a tokenizer alters it
        self.counts = np.zeros((0, 5), np.int64)  # tokens of a, of b, groups, overlaps and links of each stretch
        self.pairs = np.zeros(0, np.int64)  # the links of all stretches in turn

    def forget(self, after: int) -> None:
        """Keep the first stretches only; they are mostly the frequent ones."""
        self.known = dict(islice(self.known.items(), after))
        self.groups, self.counts = self.groups[:after], self.counts[:after]
        self.pairs = self.pairs[:self.counts[:, 4].sum()]

    def encode(self, new: list[str], together: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Encode stretches, so many as one text: ids of both sides, how many each stretch has, and whether it is whole.

        Stretches that a tokenizer does not give back byte for byte are not whole and get no ids.
        """
        texts = ["".join(new[low:low + together]) for low in range(0, len(new), together)]
        tokens = [self.a.encode(texts), self.b.encode([text[1:] for text in texts])]  # b adds the first space itself
        whole = [all(b"".join(map(side.bytes.__getitem__, ids[i])) == text.encode()
                     for side, ids in zip((self.a, self.b), tokens)) for i, text in enumerate(texts)]
        ids = [np.array([i for one, good in zip(found, whole) if good for i in one], np.int64) for found in tokens]
        whole = np.repeat(whole, together)[:len(new)] if new else np.zeros(0, bool)
        stops = np.cumsum(np.where(whole, [len(one.encode()) for one in new], 0))
        counts = [np.diff(np.searchsorted(np.cumsum(sizes[one]), stops, "right"), prepend=0)
                  for one, sizes in zip(ids, self.sizes)]
        return ids, counts, whole

    def learn(self, new: list[str]) -> None:
        """Align new stretches, laid end to end. Many short ones are encoded faster as one text."""
        usual, odd = [one for one in new if can_be_joined(one)], [one for one in new if not can_be_joined(one)]
        parts = [self.encode(usual, TOGETHER)]
        if not parts[0][2].all():
            parts = [self.encode(usual, 1)]
        parts.append(self.encode(odd, 1))
        new, whole = usual + odd, np.concatenate([part[2] for part in parts])
        a, b = (Side.of(np.concatenate([part[0][i] for part in parts]), self.sizes[i]) for i in (0, 1))
        ends = [np.cumsum(np.concatenate([part[1][i] for part in parts])) for i in (0, 1)]
        of_a, of_b = group_numbers(a, b)
        left, right = overlaps(a, b)
        linked = a.ends[left] == b.ends[right]
        totals = np.stack([*ends, np.append(0, of_a + 1)[ends[0]], np.searchsorted(left, ends[0]),
                           np.searchsorted(left[linked], ends[0])], axis=1)
        # All ids in the order group, side, place.
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        group, second = np.concatenate([of_a, of_b])[order], order >= len(a.ids)
        sign = np.full(len(order), 2)
        sign[:-1] = np.where(group[1:] != group[:-1], 2, second[1:] != second[:-1])
        words = list(map(self.words.__getitem__, (np.concatenate([a.ids, b.ids])[order] + sign * self.most).tolist()))
        low = 0
        for high, good in zip((ends[0] + ends[1]).tolist(), whole.tolist()):
            self.groups.append("".join(words[low:high]) if good else None)
            low = high
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.counts = np.concatenate([self.counts, np.diff(totals, axis=0, prepend=0)])
        self.pairs = np.concatenate([self.pairs, a.ids[left[linked]] << 32 | b.ids[right[linked]]])

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        """(tokens of a, of b, groups, overlaps, digest of the groups, linked pairs, how often each) of each text."""
        if len(self.known) > KEPT_STRETCHES:
            self.forget(after=KEPT_STRETCHES // 2)
        split = [stretches(text.decode(errors="replace")) if text else [] for text in texts]
        new = list(dict.fromkeys(one for found in split for one in found if one not in self.known))
        if new:
            self.learn(new)
        link_ends = np.cumsum(self.counts[:, 4])
        out = []
        for found in split:
            numbers = list(map(self.known.__getitem__, found))
            groups = list(map(self.groups.__getitem__, numbers))
            if not found or None in groups:
                out.append((0, 0, 0, 0, "", [], []))
                continue
            kinds, times = np.unique(np.array(numbers), return_counts=True)
            counts = self.counts[kinds]
            n_links = counts[:, 4]
            places = np.arange(n_links.sum()) + np.repeat(link_ends[kinds] - np.cumsum(n_links), n_links)
            pairs, which = np.unique(self.pairs[places], return_inverse=True)
            often = np.bincount(which, np.repeat(times, n_links)).astype(np.int64)
            digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()
            out.append((*(times @ counts[:, :4]).tolist(), digest, pairs, often))
        return out


NAMES = ["key", "n_a", "n_b", "n_groups", "n_overlaps", "groups_sha256", "pairs", "times"]
KINDS = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def aligned_texts(df: DataFrame, key: str, text: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers over every text: one row for each row of ``df``.

    Returns ``key``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups_sha256``
    (of ``a1,a2|b1;a3|b2``: ids of both sides, group by group), the linked id
    ``pairs`` (a's id times 2^32 plus b's) with how many ``times`` each, and
    ``n_overlaps``. Texts that are missing, empty or not given back byte for
    byte by both tokenizers have no tokens: zeros, and an empty digest.
    """
    def align(batches):
        aligner = kept_in_worker(f"aligner {byte_level_file} {piece_file}", lambda: Aligner(
            ByteLevelTokenizer(byte_level_file), PieceTokenizer(piece_file)))
        for batch in batches:
            chunks = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(chunks[1:] != chunks[:-1]) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(low, high - low)
                if part.num_rows:
                    columns = zip(*aligner(binary_list(part.column(1))))
                    arrays = [pa.array(column, kind) for column, kind in zip(columns, KINDS[1:])]
                    yield pa.RecordBatch.from_arrays([part.column(0), *arrays], NAMES)

    return df.select(F.col(key).cast("long").alias("key"), text_bytes(text).alias("text")).mapInArrow(
        align, "key long, n_a long, n_b long, n_groups long, n_overlaps long, groups_sha256 string, "
               "pairs array<long>, times array<long>").withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair, and whether no pair with the same second id has more."""
    pairs = aligned.select(F.arrays_zip("pairs", "times").alias("zipped")).select(F.inline("zipped")).groupBy(
        F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = pairs.groupBy(second.alias("_second")).agg(F.max("count").alias("_most"))
    return pairs.join(most, second == F.col("_second")).select("pair", "count", (F.col("count") == F.col("_most")).alias("best"))


def link_strength(aligned: DataFrame, key: str) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links with a best pair) and ``count_sum`` (of their pairs' counts) to ``aligned``.

    Keys must be unique. Pairs with at least a millionth of all links are at
    most a million: these are broadcast. The others, none of which is frequent,
    are joined by a shuffle. Each text's links are summed before they move.
    """
    counts = materialize(aligned.sparkSession, link_counts(aligned), "link_counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * FREQUENT_PAIRS >= total
    links = aligned.select(F.col(key).alias("_key"), F.arrays_zip("pairs", "times").alias("zipped")).select(
        "_key", F.inline("zipped")).withColumnRenamed("pairs", "pair")
    known = F.broadcast(counts.where(frequent))
    sums = [F.sum(F.col("times") * F.col("count")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("_best")]
    parts = [links.join(known, "pair"), links.join(known, "pair", "left_anti").join(counts.where(~frequent), "pair")]
    found = parts[0].groupBy("_key").agg(*sums).unionByName(parts[1].groupBy("_key").agg(*sums)).groupBy("_key").agg(
        F.sum("_sum").alias("_sum"), F.sum("_best").alias("_best"))
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, one: total + one)
    return aligned.join(found, F.col(key) == F.col("_key"), "left").select(
        *aligned.columns, n_links.alias("n_links"), F.coalesce("_best", F.lit(0)).alias("n_best"),
        F.coalesce("_sum", F.lit(0)).alias("count_sum"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A byte-level and a SentencePiece vocabulary aligned over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_texts(read_documents(spark, data_dir), "doc_id", "text", os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
    # Written once, rows keep their numbers whatever their ids are.
    aligned = materialize(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned_documents")
    return link_strength(aligned, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
