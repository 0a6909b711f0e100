"""Lattice of subword pieces over short byte strings, computed for many strings at once.

Every way to cut a string into vocabulary pieces is a path through its lattice.
The forward recursion sums the weights of all paths in log space; sampling walks
back from the end and picks each piece in proportion to the weight behind it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACE = "▁"  # how the vocabulary writes a space


@dataclass(frozen=True)
class Pieces:
    """Surfaces (UTF-8, with plain spaces) and log weights of a vocabulary; position is the piece's id."""

    surfaces: list[bytes]
    log_weights: np.ndarray


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece vocabulary and turn its scores into normalised log weights.

    Unigram scores are log probabilities already. Merge vocabularies score a
    piece by minus its rank, which becomes a weight by Zipf's law. Single-byte
    pieces come last, so that any text can be cut. Control pieces have no
    surface and take no part.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    is_byte = np.array([model.is_byte(i) for i in range(size)])
    hidden = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)])
    ranked = scores.min() < -1000
    logs = -np.log(np.clip(-scores, 0, size) + 10) if ranked else scores
    logs[is_byte] = logs[~is_byte & ~hidden].min() - 5
    logs[hidden] = -np.inf
    surfaces = [b"" if hidden[i] else bytes([int(model.id_to_piece(i)[3:5], 16)]) if is_byte[i]
                else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
    return Pieces(surfaces, logs - np.log(np.exp(logs).sum()))


class Lattice:
    """Cuts byte strings into the pieces of one vocabulary."""

    def __init__(self, pieces: Pieces):
        self.log_weights = pieces.log_weights
        piece, inner, edges = [-1], [False], {}
        order = np.argsort(pieces.log_weights, kind="stable")  # of equal surfaces the heaviest counts
        for i in order:
            node = 0
            for byte in pieces.surfaces[i]:
                inner[node] = True
                if (node, byte) not in edges:
                    edges[node, byte] = len(piece)
                    piece.append(-1)
                    inner.append(False)
                node = edges[node, byte]
            if node:
                piece[node] = int(i)
        self.piece = np.array(piece, np.int32)
        inner = np.array(inner)
        self.row = np.where(inner, np.cumsum(inner), 0).astype(np.int32)  # row 0 leads nowhere
        self.child = np.full((int(inner.sum()) + 1, 256), -1, np.int32)
        for (node, byte), below in edges.items():
            self.child[self.row[node], byte] = below

    def spread(self, words: list[bytes]) -> "Spread":
        return Spread(self, words)


class Spread:
    """The lattices of many words, laid out one after another.

    Word w of n bytes has n + 1 nodes from ``first[w]``. Arcs are sorted by
    their end's distance from the word's start, then by end node, so each
    distance is one slice and all words advance together.
    """

    def __init__(self, lattice: Lattice, words: list[bytes]):
        self.vocabulary = len(lattice.log_weights)
        data = np.frombuffer(b"".join(words), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(self.sizes)
        word = np.repeat(np.arange(len(words)), self.sizes)
        stop = np.repeat(ends, self.sizes)
        self.first = ends - self.sizes + np.arange(len(words))
        begins, stops, found = [], [], []
        start, length = np.arange(len(data)), 1
        node = lattice.child[lattice.row[0], data]
        while start.size:
            live = node >= 0
            start, node = start[live], node[live]
            piece = lattice.piece[node]
            hit = piece >= 0
            begins.append(start[hit])
            stops.append(start[hit] + length)
            found.append(piece[hit])
            inside = start + length < stop[start]
            start, node = start[inside], node[inside]
            node = lattice.child[lattice.row[node], data[start + length]]
            length += 1
        none = np.empty(0, np.int64)
        begin, end = np.concatenate([none, *begins]), np.concatenate([none, *stops])
        piece = np.concatenate([none, *found])
        distance = end - (ends - self.sizes)[word[begin]]
        nodes = len(data) + len(words)
        end = end + word[begin]
        order = np.argsort(distance * (nodes + 1) + end, kind="stable")
        self.begin, self.end, self.piece = (begin + word[begin])[order], end[order], piece[order]
        self.slices = np.searchsorted(distance[order], np.arange(1, int(self.sizes.max(initial=0)) + 2))
        self.nodes = nodes
        self.weigh(lattice.log_weights)

    def weigh(self, log_weights: np.ndarray) -> "Spread":
        """Sum all paths under these piece weights."""
        self.forward = total = np.full(self.nodes, -np.inf)
        total[self.first] = 0.0
        weights = log_weights[self.piece]
        self.share = np.empty(len(self.piece))  # of the paths into an arc's end, those that use the arc
        for low, high in zip(self.slices[:-1], self.slices[1:]):
            if low == high:
                continue
            end = self.end[low:high]
            heads = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
            counts = np.diff(np.append(heads, high - low))
            through = total[self.begin[low:high]] + weights[low:high]
            top = np.maximum.reduceat(through, heads)
            summed = top + np.log(np.add.reduceat(np.exp(through - np.repeat(top, counts)), heads))
            total[end[heads]] = summed
            self.share[low:high] = np.exp(through - np.repeat(summed, counts))
        return self

    def log_likelihood(self) -> np.ndarray:
        """Natural log of the summed weight of all segmentations of each word."""
        return self.forward[self.first + self.sizes]

    def expected_counts(self, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, word w counting ``times[w]``."""
        flow = np.zeros(len(self.forward))
        flow[self.first + self.sizes] = times
        used = np.zeros(len(self.piece))
        for low, high in zip(self.slices[-2::-1], self.slices[:0:-1]):
            used[low:high] = flow[self.end[low:high]] * self.share[low:high]
            np.add.at(flow, self.begin[low:high], used[low:high])
        return np.bincount(self.piece, used, self.vocabulary)

    def sampler(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Arcs by end node with running shares: (begin, piece, running share, arcs before each node)."""
        order = np.argsort(self.end, kind="stable")
        before = np.searchsorted(self.end[order], np.arange(len(self.forward) + 1))
        return self.begin[order], self.piece[order], np.cumsum(self.share[order]), before
