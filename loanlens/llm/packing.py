"""Packing of tokenised texts into training sequences under several limits at once.

Every sequence has room for so many tokens, segments and loss-bearing tokens.
A sequence takes the piece whose demands, as a vector, agree best with the room
that is left (their dot product), until nothing fits; a gap worth filling gets
the start of a longer piece. Texts longer than a sequence are cut first.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, kept_in_worker, read_documents, text_bytes

ID_BYTES = 4
# Pieces that a task packs against each other at once.
POOL_PIECES = 1024
# Words whose ids a worker process keeps, and the longest word it keeps.
KEPT_WORDS, KEPT_WORD_BYTES = 600_000, 64
# Stands between words that are encoded together.
WORD_MARK = "\x01"
# Bytes of ids in one batch of results.
BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most, and the shortest piece that is cut off to fill a gap."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    least_cut: int = 32


class WordTokenizer:
    """Token ids of a text, looked up word by word.

    The tokenizer's own rules never join characters across white space, so a
    text's ids are those of its words in turn. Ids are 32-bit, little-endian on
    the machines that Spark runs on.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.mark_ids = self._ids([WORD_MARK])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. One long text of marked words is encoded faster than many short ones."""
        ids = np.array(self._ids([f" {WORD_MARK} ".join(words)])[0], "<u4")
        marks = np.flatnonzero(ids == self.mark_ids[0]) if len(self.mark_ids) == 1 else []
        if len(marks) != len(words) - 1:  # a word holds the mark itself, or the vocabulary lacks it
            return [array("I", one).tobytes() for one in self._ids(words)]
        data = ids.tobytes()
        starts, ends = (marks + 1) * ID_BYTES, marks * ID_BYTES
        return [data[low:high] for low, high in zip([0, *starts.tolist()], [*ends.tolist(), len(data)])]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:  # the words met first are mostly the frequent ones
            self.known = dict(islice(self.known.items(), KEPT_WORDS // 2))
        known = self.known
        split = [_words(text) for text in texts]
        found = [list(map(known.get, words)) for words in split]
        gaps = []  # (ids of a text, place, word) of words that are not known yet
        for words, ids in zip(split, found):
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                gaps.append((ids, at, words[at]))
        new = list({word for _, _, word in gaps})
        if new:
            fresh = dict(zip(new, self._encode_words([word.decode(errors="replace") for word in new])))
            for ids, at, word in gaps:
                ids[at] = fresh[word]
            known.update((word, ids) for word, ids in fresh.items() if len(word) <= KEPT_WORD_BYTES)
        return [b"".join(ids) for ids in found]


# Where a letter meets other signs the tokenizer cuts anyway; a space there makes more words equal.
LETTER_END = re.compile(rb"(?<=[a-z])(?=[.,!?*$%&#])")


def _words(text: bytes) -> list[bytes]:
    """Parts that can be encoded one by one: lower case, as the tokenizer makes it, and cut where it cuts.

    Texts that may hold the name of a special token are left as they are.
    """
    return text.split() if b"<|" in text else LETTER_END.sub(b" ", text.lower()).split()


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of a text; those from ``loss_from`` on bear loss."""

    key: int | None
    ids: bytes
    start: int
    length: int
    loss_from: int

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """The most leading tokens that keep within both limits."""
        return min(self.length, tokens, max(0, self.loss_from - self.start) + loss_tokens)

    def cut(self, length: int) -> "Piece":
        """Take the first tokens off as a piece of their own."""
        head = Piece(self.key, self.ids, self.start, length, self.loss_from)
        self.start += length
        self.length -= length
        return head


def pack_pool(pool: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences from the pool; unless it is the last pool, the pieces of an unfilled sequence come back."""
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    need = np.array([[p.length, 1, p.loss(p.length)] for p in pool], float).reshape(-1, 3) / room
    there = np.ones(len(pool), bool)
    done: list[list[Piece]] = []
    while there.any():
        left, chosen = np.ones(3), []
        while True:
            fits = there & (need <= left + 1e-9).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, need @ left, -1.0)))
            chosen.append(pool[best])
            there[best] = False
            left = left - need[best]
        gap, loss_gap = round(left[0] * room[0]), round(left[2] * room[2])
        if there.any() and gap >= limits.least_cut and left[1] * room[1] > 0.5:
            longest = int(np.argmax(np.where(there, need[:, 0], -1.0)))
            size = pool[longest].fitting(gap, loss_gap)
            if limits.least_cut <= size < pool[longest].length:
                chosen.append(pool[longest].cut(size))
                rest = pool[longest]
                need[longest] = np.array([rest.length, 1, rest.loss(rest.length)]) / room
                gap -= size
        if not there.any() and not last and gap >= limits.least_cut:
            return done, chosen
        done.append(chosen)
    return done, []


def pack_texts(df: DataFrame, key: str, text: str, tokenizer_file: str, end_id: int, limits: Limits = Limits(),
               prompt: str | None = None) -> DataFrame:
    """Tokenise and pack all texts; each row of the result is one piece in its place.

    ``prompt`` names a column of text that goes before ``text`` and bears no
    loss. Each text ends with ``end_id``. Returns ``key``, ``start`` and
    ``length`` of the piece, its ``ids`` (little-endian 32-bit), ``doc_tokens``
    of its text, ``sequence_id`` and ``offset`` in the sequence. Missing texts
    count as empty and hold the end token only; repeated rows are packed each.
    Every task packs the rows it reads, so nothing is shuffled.
    """
    if limits.loss_tokens < 1 or limits.segments < 1 or limits.tokens < 1:
        raise ValueError("a sequence needs room for one token")

    def pack(batches):
        from pyspark import TaskContext

        tokenizer, end = kept_in_worker(f"words {tokenizer_file}", lambda: WordTokenizer(tokenizer_file)), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        pool: list[Piece] = []
        rows: list[tuple] = []
        held = 0

        def place(pieces: list[Piece]) -> None:
            nonlocal sequence, held
            offset = 0
            for p in pieces:
                ids = p.ids[p.start * ID_BYTES:(p.start + p.length) * ID_BYTES]
                rows.append((p.key, p.start, p.length, ids, len(p.ids) // ID_BYTES, sequence, offset))
                offset += p.length
                held += len(ids)
            sequence += 1

        def out() -> pa.RecordBatch:
            nonlocal rows, held
            columns = list(zip(*rows)) or [()] * 7
            batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, KINDS)], NAMES)
            rows, held = [], 0
            return batch

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                prompts, texts = (tokenizer.encode(binary_list(part.column(i))) for i in (1, 2))
                for key_, before, ids in zip(part.column(0).to_pylist(), prompts, texts):
                    whole = before + ids + end
                    rest = Piece(key_, whole, 0, len(whole) // ID_BYTES, len(before) // ID_BYTES)
                    while (size := rest.fitting(limits.tokens, limits.loss_tokens)) < rest.length:
                        place([rest.cut(size)])
                        if held >= BATCH_BYTES:
                            yield out()
                    pool.append(rest)
                    if len(pool) >= POOL_PIECES:
                        done, pool = pack_pool(pool, limits, last=False)
                        for pieces in done:
                            place(pieces)
                if held >= BATCH_BYTES:
                    yield out()
        for pieces in pack_pool(pool, limits, last=True)[0]:
            place(pieces)
        yield out()

    return df.select(F.col(key).cast("long").alias("key"), text_bytes(prompt).alias("prompt") if prompt
                     else F.lit(b"").alias("prompt"), text_bytes(text).alias("text")).mapInArrow(
        pack, "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("key", key)


NAMES = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def packed_documents(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of at most 2048 tokens, each ending with token 1.

    Plain documents have no limit on segments but their tokens.
    """
    return pack_texts(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1,
                      limits=Limits(segments=2048))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece."""
    return packed_documents(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
