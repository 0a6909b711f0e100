"""Language-model score of texts: unigram word models that back off to a subword lattice.

A word seen in training keeps its discounted share of the counts. What the
discount frees goes to the lattice, which spreads it over all byte strings: a
word's share is the summed weight of all its segmentations into the pieces of
an existing vocabulary. The vocabulary's own scores are the starting weights;
expectation steps over the training words fit them to the corpus.

Texts of several kinds (languages, say) get one such model each, backed off to
the words of all kinds. A text's probability is the sum over the kinds, so its
own kind is never read.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, id_remainder, read_documents, text_bytes
from loanlens.llm.lattice import Lattice, Pieces, load_pieces
from loanlens.session import materialize

# Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000
# The most frequent words, whose scores every task holds; the others are joined.
FREQUENT_WORDS = 50_000
# Words whose lattices are computed at once.
LATTICE_WORDS = 20_000
# Expectation steps that fit the piece weights.
FIT_STEPS = 3
# Kinds of text with a model of their own; texts of rarer kinds share the last one.
KINDS = 6


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; other letters stay as they are."""
    return text.lower().split()


@dataclass(frozen=True)
class Totals:
    """What the training texts of one kind, or all of them, add up to."""

    texts: int       # the count of the end token
    words: int
    types: int       # different words
    discount: float  # taken from every seen word's count

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    def back_off(self, counts: np.ndarray, below: np.ndarray) -> np.ndarray:
        """Natural-log probability of words with these counts, given the log probability that the rest follows."""
        if not self.tokens:
            return below
        with np.errstate(divide="ignore"):
            seen = np.log(np.maximum(counts - self.discount, 0.0) / self.tokens)
            return np.logaddexp(seen, np.log(self.discount * self.types / self.tokens) + below)


@dataclass(frozen=True)
class TextModel:
    """Word totals and fitted piece weights (natural log, one row a kind)."""

    pieces: Pieces
    weights: np.ndarray
    all_kinds: Totals
    kinds: list[Totals]

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 probability under add-0.1 smoothing of tokens with these training counts."""
        types = self.all_kinds.types + (self.all_kinds.texts > 0)
        return np.log10((count + 0.1) / (self.all_kinds.tokens + 0.1 * (types + 1)))

    def word_logs(self, lattice: Lattice, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """log10 probability of each word under each kind; ``counts`` has one row a kind."""
        spread = lattice.spread([b" " + word for word in words])
        total = counts.sum(axis=0)
        return np.array([
            kind.back_off(own, self.all_kinds.back_off(total, spread.weigh(weights).log_likelihood()))
            for kind, own, weights in zip(self.kinds, counts, self.weights)]) / np.log(10)

    def end_logs(self) -> np.ndarray:
        """log10 of each kind's share of the texts, and of the chance that a text ends at a token."""
        share = np.array([(kind.texts + 0.5) / (self.all_kinds.texts + 0.5 * len(self.kinds)) for kind in self.kinds])
        end = np.array([(kind.texts + 0.5) / (kind.tokens + 1) for kind in self.kinds])
        return np.log10(share * end)


def _count_words(batches):
    """Word counts of training texts by kind; words of held-out texts (kind -1) are listed with count 0."""
    counts: dict[int, Counter[bytes]] = {}

    def out():
        sizes = [len(words) for words in counts.values()]
        batch = pa.RecordBatch.from_arrays(
            [pa.array([word for words in counts.values() for word in words], pa.binary()),
             pa.array(np.repeat(np.array(list(counts), np.int64), sizes)),
             pa.array([n for words in counts.values() for n in words.values()], pa.int64())], ["word", "kind", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for kind, text in zip(batch.column(0).to_pylist(), binary_list(batch.column(1))):
            words = words_of(text)
            counts.setdefault(kind, Counter()).update(words if kind >= 0 else dict.fromkeys(words, 0))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield out()
    yield out()


def _blocks(batches):
    """Words and their counts by kind, a bounded number at once."""
    for batch in batches:
        for low in range(0, batch.num_rows, LATTICE_WORDS):
            block = batch.slice(low, LATTICE_WORDS)
            yield binary_list(block.column(0)), np.array([c.to_numpy() for c in block.columns[1:]])


def fit_pieces(words: DataFrame, pieces: Pieces, kinds: int, steps: int = FIT_STEPS) -> np.ndarray:
    """Fit each kind's piece weights to its distinct training words by expectation maximisation.

    Each task sums the expected uses of every piece; one number for each piece
    and kind comes back. Pieces that no word uses keep a small weight.
    """
    weights = np.tile(pieces.log_weights, (kinds, 1))
    for _ in range(steps):
        def expect(batches, weights=weights):
            lattice, used = Lattice(pieces), np.zeros(weights.shape)
            for block, counts in _blocks(batches):
                for kind in range(kinds):
                    own = [b" " + block[i] for i in np.flatnonzero(counts[kind])]
                    if own:
                        used[kind] += lattice.spread(own).weigh(weights[kind]).expected_counts(np.ones(len(own)))
            kind, piece = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(piece), pa.array(used[kind, piece])],
                                             ["kind", "piece", "used"])

        summed = words.mapInArrow(expect, "kind long, piece long, used double").groupBy("kind", "piece").agg(
            F.sum("used").alias("used")).toPandas()
        used = np.where(pieces.log_weights > -np.inf, 1e-3, 0.0) * np.ones((kinds, 1))
        used[summed["kind"], summed["piece"]] += summed["used"]
        with np.errstate(divide="ignore"):
            weights = np.log(used / used.sum(axis=1, keepdims=True))
    return weights


def _kind_index(df: DataFrame, kind: str | None, held_out: F.Column) -> tuple[F.Column, list[int]]:
    """Number of each row's kind, and how many training texts each kind has."""
    if kind is None:
        return F.lit(0), [df.where(~held_out).count()]
    largest = df.where(~held_out).groupBy(kind).count().orderBy(F.desc("count"), kind)
    names = [row[kind] for row in largest.limit(KINDS - 1).collect()]
    index = F.lit(len(names))
    for i, name in enumerate(names):
        index = F.when(F.col(kind).eqNullSafe(F.lit(name)), i).otherwise(index)
    texts = dict(df.where(~held_out).groupBy(index.alias("kind")).count().collect())
    return index, [texts.get(i, 0) for i in range(len(names) + 1)]


def lattice_scores(df: DataFrame, key: str, text: str, held_out: F.Column, model_file: str,
                   kind: str | None = None) -> DataFrame:
    """Score each text with a model of the texts that are not held out.

    ``kind`` names a column that sorts training texts into kinds. Returns
    ``key``, held_out, n_tokens, n_known, train_tokens, base_score and score
    (log10). A missing text counts as empty and holds its end only. Each row
    is scored on its own, repeated keys too. With no training text all words
    are unseen and the lattice alone scores them.
    """
    spark = df.sparkSession
    index, texts = _kind_index(df, kind, held_out)
    columns = [f"n{i}" for i in range(len(texts))]
    rows = df.select(F.col(key).cast("long").alias("key"), held_out.alias("held_out"),
                     F.when(held_out, -1).otherwise(index).cast("long").alias("kind"), text_bytes(text).alias("text"))
    words = materialize(spark, rows.select("kind", "text").mapInArrow(_count_words, "word binary, kind long, n long")
                        .groupBy("word").agg(*[F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0)).alias(name)
                                               for i, name in enumerate(columns)]), "training_words")
    total = sum((F.col(name) for name in columns), F.lit(0))
    sums = words.agg(*[measure.alias(f"{name}_{what}") for name, n in [*((c, F.col(c)) for c in columns), ("all", total)]
                       for what, measure in (("words", F.sum(n)), ("types", F.count_if(n > 0)),
                                             ("once", F.count_if(n == 1)), ("twice", F.count_if(n == 2)))]).first()

    def totals(name: str, own_texts: int) -> Totals:
        words_, types, once, twice = (sums[f"{name}_{what}"] or 0 for what in ("words", "types", "once", "twice"))
        return Totals(own_texts, words_, types, min(0.95, max(0.1, once / max(once + 2 * twice, 1))))

    pieces = load_pieces(model_file)
    model = TextModel(pieces, fit_pieces(words, pieces, len(texts)), totals("all", sum(texts)),
                      [totals(name, n) for name, n in zip(columns, texts)])
    logs = [f"log{i}" for i in range(len(texts))]

    def score_words(batches):
        lattice = Lattice(model.pieces)
        for block, counts in _blocks(batches):
            total_ = counts.sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block, pa.binary()), pa.array(total_), pa.array(model.base(total_)),
                 *map(pa.array, model.word_logs(lattice, block, counts))], ["word", "n", "word_base", *logs])

    scored = words.mapInArrow(score_words, "word binary, n long, word_base double, "
                              + ", ".join(f"{name} double" for name in logs))
    top = words.orderBy(total.desc(), "word").limit(FREQUENT_WORDS).toPandas()
    frequent = spark.sparkContext.broadcast((
        {bytes(word): i for i, word in enumerate(top["word"])}, top[columns].to_numpy(np.int64).T))

    def score_texts(batches):
        """One row a text with its frequent words summed, and one for each rare word in it."""
        from pyspark import TaskContext

        places, counts = frequent.value
        table = np.vstack([model.base(counts.sum(axis=0)), counts.sum(axis=0) > 0,
                           model.word_logs(Lattice(model.pieces), list(places), counts)]).T
        start = np.concatenate([[float(model.base(np.array(sum(texts)))), sum(texts) > 0], model.end_logs()])
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            keys, held_outs, sizes, sums_, owners, rare_words, times = [], [], [], [], [], [], []
            first = row
            for key_, held_out_, text_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                              binary_list(batch.column(2))):
                found = words_of(text_)
                place = [places.get(word, -1) for word in found]
                rare = Counter([word for word, at in zip(found, place) if at < 0])
                at_ = np.array(place, np.int64)
                keys.append(key_)
                held_outs.append(held_out_)
                sizes.append(len(found) + 1)
                sums_.append(start + table[at_[at_ >= 0]].sum(axis=0))
                owners += [row] * len(rare)
                rare_words += rare
                times += rare.values()
                row += 1
            sums_, none = np.array(sums_).reshape(len(keys), len(start)), len(owners)
            # A text's own row has a key that no word has (words hold no line break), so these rows spread evenly.
            yield pa.RecordBatch.from_arrays([
                pa.array([*range(first, row), *owners], pa.int64()),
                pa.array(keys + [None] * none, pa.int64()), pa.array(held_outs + [None] * none, pa.bool_()),
                pa.array([*(b"\n%d" % r for r in range(first, row)), *rare_words], pa.binary()),
                pa.array(sizes + times, pa.int64()),
                *[pa.array(np.concatenate([column, np.zeros(none)])) for column in sums_.T]],
                ["row", "key", "held_out", "word", "times", "base", "seen", *[f"sum_{name}" for name in logs]])

    parts = rows.select("key", "held_out", "text").mapInArrow(
        score_texts, "row long, key long, held_out boolean, word binary, times long, base double, seen double, "
                     + ", ".join(f"sum_{name} double" for name in logs))
    times = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    add = lambda own, word: F.sum(F.col(own) + times * F.coalesce(F.col(word), F.lit(0.0)))
    summed = parts.join(scored, "word", "left").groupBy("row").agg(
        F.max("key").alias(key), F.max("held_out").alias("held_out"),
        F.max(F.when(F.col("n").isNull(), F.col("times"))).alias("n_tokens"),
        F.sum(F.col("seen") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).cast("long").alias("n_known"),
        add("base", "word_base").alias("base_score"), *[add(f"sum_{name}", name).alias(name) for name in logs])
    best = F.greatest(*logs) if len(logs) > 1 else F.col(logs[0])
    return summed.select(
        key, "held_out", "n_tokens", "n_known", F.lit(model.all_kinds.tokens).cast("long").alias("train_tokens"),
        "base_score", (best + F.log10(sum((F.pow(F.lit(10.0), F.col(name) - best) for name in logs), F.lit(0.0))))
        .alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a tenth, chosen by its id, is held out from training."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_scores(read_documents(spark, data_dir), "doc_id", "text", id_remainder("doc_id", 10) == 0,
                          model_file, kind="lang")
