"""Sampled SentencePiece segmentation of texts, and its lossless decoding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, read_documents, text_bytes
from loanlens.llm.lattice import Lattice, Pieces, load_pieces

# Bytes of text whose lattices a task holds at once.
CHUNK_BYTES = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: an even 64-bit hash of each number."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample_pieces(lattice: Lattice, texts: list[bytes], keys: list[int], seed: int) -> list[np.ndarray]:
    """Piece ids of one sampled segmentation per text.

    A text gets one leading space and is cut before single spaces, so no piece
    crosses words. The random number behind each piece depends on the seed, the
    row's key and the place in the text only, so a row's result is the same in
    any batch, partition or run.
    """
    index: dict[bytes, int] = {}
    tokens, per_text = [], []
    for text in texts:
        words = [b" " + part for part in text.split(b" ")]
        tokens += [index.setdefault(word, len(index)) for word in words]
        per_text.append(len(words))
    token = np.array(tokens, np.int64)
    spread = lattice.spread(list(index))
    begin, piece, running, before = spread.sampler()
    size = spread.sizes[token]
    place = np.cumsum(size) - size                      # of the token in all texts
    text_start = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), per_text)
    rows = _mix(np.array(keys, np.int64).view(np.uint64) ^ _mix(np.array([seed], np.uint64)))
    chosen = np.full(int(text_start[-1]), -1, np.int32)  # a piece's id stands where it begins
    first, at = spread.first[token], size
    active = np.arange(len(token))
    while active.size:
        node = first[active] + at[active]
        arc, high = before[node], before[node + 1]
        forked = np.flatnonzero(high - arc > 1)           # more than one piece ends here
        some, low, high = active[forked], arc[forked], high[forked]
        where = (place[some] + at[some] - text_start[owner[some]]).astype(np.uint64)
        even = (_mix(rows[owner[some]] ^ _mix(where)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        under = np.where(low > 0, running[low - 1], 0.0)
        drawn = np.searchsorted(running, under + even * (running[high - 1] - under), side="right")
        arc[forked] = np.clip(drawn, low, high - 1)
        at[active] = begin[arc] - first[active]
        chosen[place[active] + at[active]] = piece[arc]
        active = active[at[active] > 0]
    return [(part := chosen[a:b])[part >= 0] for a, b in zip(text_start[:-1], text_start[1:])]


def decode_pieces(pieces: Pieces, ids: list[int]) -> bytes:
    """The text a segmentation came from; the leading space that encoding added is removed."""
    return b"".join([pieces.surfaces[i] for i in ids])[1:]


def encode_samples(df: DataFrame, key: str, text: str, model_file: str, seed: int = 0) -> DataFrame:
    """Sample one segmentation of each text: ``key``, ``piece_ids`` and ``lossless``.

    Forward filtering sums all segmentations of each distinct word of a chunk,
    backward sampling draws one for each occurrence. ``lossless`` tells whether
    decoding gave back the very bytes. A missing text is encoded as an empty one
    (one space piece); rows without a key draw as key 0; repeated rows with the
    same key and text get the same pieces; other columns are dropped.
    """
    pieces = load_pieces(model_file)

    def encode(batches):
        lattice = Lattice(pieces)

        def out(keys, texts):
            found = sample_pieces(lattice, texts, [k or 0 for k in keys], seed)
            same = [decode_pieces(pieces, ids.tolist()) == text for ids, text in zip(found, texts)]
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.int32), *found])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, values), pa.array(same)],
                ["key", "piece_ids", "lossless"])

        for batch in batches:
            keys, texts, held = [], [], 0
            for k, value in zip(batch.column(0).to_pylist(), binary_list(batch.column(1))):
                keys.append(k)
                texts.append(value)
                held += len(value)
                if held >= CHUNK_BYTES:
                    yield out(keys, texts)
                    keys, texts, held = [], [], 0
            if keys:
                yield out(keys, texts)

    return (df.select(F.col(key).cast("long").alias("key"), text_bytes(text).alias("text"))
            .mapInArrow(encode, "key long, piece_ids array<int>, lossless boolean")
            .withColumnRenamed("key", key))


def sampled_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reproducible sampled segmentation of every document, with the round trip checked."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_samples(read_documents(spark, data_dir), "doc_id", "text", model_file, seed=13)
