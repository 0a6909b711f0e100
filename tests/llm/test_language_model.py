"""Lattice sums, sampling and text scores against plain recursion and counting."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from loanlens.llm.common import id_remainder
from loanlens.llm.lattice import Lattice, Pieces, load_pieces
from loanlens.llm.likelihood import lattice_scores
from loanlens.llm.segmentation import decode_pieces, encode_samples, sample_pieces

SMALL = Pieces([b"a", b"b", b"ab", b"ba", b"aba", b" "], np.log([0.2, 0.2, 0.2, 0.1, 0.1, 0.2]))


def paths(text: bytes, pieces: Pieces) -> dict[tuple[int, ...], float]:
    """Weight of every segmentation."""
    if not text:
        return {(): 1.0}
    return {(i, *rest): math.exp(pieces.log_weights[i]) * weight
            for i, surface in enumerate(pieces.surfaces) if surface and text.startswith(surface)
            for rest, weight in paths(text[len(surface):], pieces).items()}


def test_lattice_sums_all_segmentations():
    words = [b"abab", b"", b"ba", b"ababababa"]
    spread = Lattice(SMALL).spread(words)
    for word, log in zip(words, spread.log_likelihood()):
        assert math.isclose(math.exp(log), sum(paths(word, SMALL).values()))
    expected = np.zeros(6)
    for word, times in zip(words, [2, 1, 3, 1]):
        found = paths(word, SMALL)
        for path, weight in found.items():
            expected += times * weight / sum(found.values()) * np.bincount(path, minlength=6)
    assert np.allclose(spread.expected_counts(np.array([2.0, 1, 3, 1])), expected)


def test_samples_follow_the_weights():
    texts, keys = [b"abab"] * 4000, list(range(4000))
    drawn = Counter(tuple(ids.tolist()) for ids in sample_pieces(Lattice(SMALL), texts, keys, seed=1))
    found = paths(b" abab", SMALL)
    assert set(drawn) == set(found)
    for path, weight in found.items():
        assert abs(drawn[path] / 4000 - weight / sum(found.values())) < 0.04


@pytest.fixture(scope="module")
def piece_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_encoding_is_lossless_and_repeatable(docs, rows, strange_docs, no_docs, piece_file):
    pieces = load_pieces(piece_file)
    first = {r["doc_id"]: r for r in encode_samples(docs, "doc_id", "text", piece_file, 3).collect()}
    again = {r["doc_id"]: r for r in encode_samples(docs.coalesce(1), "doc_id", "text", piece_file, 3).collect()}
    assert first == again and len(first) == len(rows)
    for doc_id, text, *_ in rows:
        assert first[doc_id]["lossless"]
        assert decode_pieces(pieces, first[doc_id]["piece_ids"]).decode() == (text or "")
    assert encode_samples(strange_docs, "doc_id", "text", piece_file).count() == 4
    assert encode_samples(no_docs, "doc_id", "text", piece_file).count() == 0


def test_scores_match_counts(docs, rows, strange_docs, no_docs, piece_file):
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    words = {i: [*(text or "").encode().lower().split(), None] for i, text, *_ in rows}
    counts = Counter(word for i, found in words.items() if not held(i) for word in found)
    total, types = sum(counts.values()), len(counts)
    result = lattice_scores(docs, "doc_id", "text", id_remainder("doc_id", 10) == 0, piece_file, kind="lang").collect()
    assert len(result) == len(rows)
    for row in result:
        found = words[row["doc_id"]]
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (types + 1))) for word in found)
        assert row["held_out"] == held(row["doc_id"]) and row["train_tokens"] == total
        assert (row["n_tokens"], row["n_known"]) == (len(found), sum(counts[word] > 0 for word in found))
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and -1e6 < row["score"] < 0
    for odd, expected in ((strange_docs, 4), (no_docs, 0)):
        assert lattice_scores(odd, "doc_id", "text", id_remainder("doc_id", 10) == 0, piece_file).count() == expected
