"""Toxicity of texts by a weighted finite-state pattern grammar.

A lexicon transducer turns words into symbols: insult, threat, target,
negation, speech verb or other. Three small transducers read these symbols and
weigh what they find by its surroundings: whom it aims at, whether it is
negated, whether someone else is being quoted. Their composition is computed
once as a single table and runs over every clause that holds an insult or a
threat. The insults and their weights are learned from labelled texts, by word
beginnings, so that inflected forms count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import id_remainder, new_name, read_documents
from loanlens.session import materialize
from loanlens.sources.tables import bounded_broadcast

# Labelled texts that the lexicon is learned from at most; chosen by a hash of their id.
TRAINING_TEXTS = 20_000
# Learned word beginnings that are kept at most, best first.
LEXICON_ENTRIES = 5_000
# Lengths of word beginnings that are tried; longer words count by their first letters.
STEM_LENGTHS = range(4, 9)
# Word beginnings that a task counts before it hands the counts on.
COUNTED_STEMS = 300_000
# How many times more often a learned word beginning occurs in toxic texts than in clean ones, at least.
LEAST_LIFT = 3
# Odds of a text without matches at most, however many of the labelled texts are toxic.
PRIOR_ODDS = 1 / 3
# Weight of listed insults and threats that the labels say nothing about.
LISTED_WEIGHT = 4.0

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH = range(6)
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = ".!?;\n"
# A clause longer than this is judged by the words around each match.
CLAUSE_LETTERS = 400

# Words in English, French, Spanish and German.
INSULTS = "idiot moron imbecile scum loser stupid pathetic worthless disgusting".split()
THREATS = "kill murder strangle tuer asesinar ermorden".split()
TARGETS = "you your they them he she vous toi usted ustedes ihr dich".split()
NEGATIONS = "not never nobody isn aren jamais nunca nicht niemals".split()
SPEECH_VERBS = "said says wrote called quoted reported sagte schrieb dijo llamó écrit disait".split()
CONTEXT = {word: symbol for words, symbol in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (SPEECH_VERBS, SPEECH))
           for word in words}


@dataclass(frozen=True)
class Transducer:
    """States with moves (state, symbol) -> (next state, factor); missing moves stay and weigh 1."""

    states: int
    moves: dict[tuple[int, int], tuple[int, float]] = field(default_factory=dict)

    def move(self, state: int, symbol: int) -> tuple[int, float]:
        return self.moves.get((state, symbol), (state, 1.0))

    def compose(self, other: "Transducer") -> "Transducer":
        """One transducer that reads each symbol with both and multiplies their factors."""
        moves = {}
        for a, b, symbol in product(range(self.states), range(other.states), range(SPEECH + 1)):
            (to_a, by_a), (to_b, by_b) = self.move(a, symbol), other.move(b, symbol)
            moves[a * other.states + b, symbol] = to_a * other.states + to_b, by_a * by_b
        return Transducer(self.states * other.states, moves)


# A named target makes an insult heavier; a threat without one is mostly not aimed at anybody.
AIM = Transducer(2, {(0, TARGET): (1, 1.0), (0, THREAT): (0, 0.25), (1, INSULT): (1, 1.2)})
# A negation reaches the next two words.
DENIAL = Transducer(3, {
    **{(state, NEGATION): (2, 1.0) for state in range(3)},
    **{(state, symbol): (state - 1, 0.6 if symbol in (INSULT, THREAT) else 1.0)
       for state in (1, 2) for symbol in (OTHER, INSULT, THREAT, TARGET, SPEECH)}})
# After a speech verb the rest of the clause is someone else's.
QUOTATION = Transducer(2, {(0, SPEECH): (1, 1.0), (1, INSULT): (1, 0.7), (1, THREAT): (1, 0.5)})
GRAMMAR = AIM.compose(DENIAL).compose(QUOTATION)


@dataclass(frozen=True)
class ToxicityModel:
    """Log odds of a text without matches, and the weight of each insulting or threatening word beginning."""

    prior: float
    stems: dict[str, tuple[int, float]]


def _finder(model: ToxicityModel):
    """Searches a text for all word beginnings of the lexicon at once."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for stem in model.stems:
        found.add_word(stem, stem)
    if model.stems:
        found.make_automaton()
    return found


def score_text(text: str, model: ToxicityModel, finder) -> tuple[float, int]:
    """Probability that a text is toxic, and the number of clauses that speak for it.

    Within a text each word beginning counts once, where it weighs most.
    """
    low = text.lower()
    clauses: dict[tuple[int, int], None] = {}
    done = -1
    for last, stem in finder.iter(low) if model.stems else ():
        first = last - len(stem) + 1
        if first < done or (first and low[first - 1].isalpha()):
            continue
        start = max(low.rfind(mark, max(0, first - CLAUSE_LETTERS), first) for mark in CLAUSE_END) + 1
        ends = [end for mark in CLAUSE_END if (end := low.find(mark, last, last + CLAUSE_LETTERS)) >= 0]
        done = min(ends, default=min(len(low), last + CLAUSE_LETTERS))
        if cut := WORD.match(low, done):  # a window ends behind a whole word
            done = cut.end()
        clauses[max(start, first - CLAUSE_LETTERS), done] = None
    weights: dict[str, float] = {}
    matched = 0
    for start, end in clauses:
        state, before = 0, len(weights)
        for word in WORD.findall(low, start, end):
            stem = next((word[:n] for n in range(len(word), 2, -1) if word[:n] in model.stems), None)
            symbol, weight = model.stems[stem] if stem else (CONTEXT.get(word, OTHER), 0.0)
            state, factor = GRAMMAR.move(state, symbol)
            if stem:
                weights[stem] = max(weights.get(stem, 0.0), weight * factor)
        matched += len(weights) > before
    odds = model.prior + sum(weights.values())
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))), matched


def _count_stems(batches):
    """In how many toxic and clean texts each word beginning occurs."""
    counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()

    def out():
        stems = list(counts[0].keys() | counts[1].keys())
        batch = pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()),
             pa.array([counts[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])
        for counter in counts:
            counter.clear()
        return batch

    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n})
            if len(counts[0]) + len(counts[1]) > COUNTED_STEMS:
                yield out()
    yield out()


def learn_toxicity(texts: DataFrame, text: str, toxic: str) -> ToxicityModel:
    """Learn insulting word beginnings from texts labelled 0 or 1.

    A beginning is kept if it occurs in a far larger part of the toxic texts than
    of the clean ones, whatever the share of either: its log-likelihood ratio
    must exceed what the best of as many chance beginnings would reach. Its
    weight is the log odds it adds. Listed insults
    stay in use where the labels say nothing about them. Near copies of a text
    would all vouch for its rare words, so texts that agree in the smallest
    hash of three words in a row count once.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    # The array around the words binds them, so that they are split once and not for every word.
    least = F.transform(F.array(words), lambda all_: F.array_min(F.transform(
        all_, lambda word, i: F.xxhash64(word, F.get(all_, i + 1), F.get(all_, i + 2)))))[0]
    labelled = materialize(texts.sparkSession, texts.select(
        F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), least.alias("least")).where("toxic in (0, 1)")
        .dropDuplicates(["toxic", "least"]), "labelled_texts")
    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    listed = {word: (INSULT, LISTED_WEIGHT) for word in INSULTS} | {word: (THREAT, LISTED_WEIGHT) for word in THREATS}
    prior = math.log(min((bad + 1) / (good + 9), PRIOR_ODDS))
    if not bad or not good:
        return ToxicityModel(prior, listed)
    share = bad / (bad + good)
    stems = labelled.mapInArrow(_count_stems, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    all_ = F.col("toxic") + F.col("clean")
    ratio = (F.col("toxic") * F.log(F.col("toxic") / (all_ * share))
             + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (all_ * (1 - share)))).otherwise(0))
    stems = materialize(texts.sparkSession, stems, "word_beginnings")
    strong = (stems.where((F.col("toxic") >= 3) & (F.col("toxic") * good > LEAST_LIFT * F.col("clean") * bad))
              .withColumn("ratio", ratio).where(F.col("ratio") > math.log(stems.count() + 1))
              .orderBy(F.desc("ratio"), F.desc(F.length("stem")), "stem").limit(LEXICON_ENTRIES).collect())
    kept: dict[str, tuple[int, float]] = {}
    for row in strong:
        stem = row["stem"]
        # Of beginnings of the same words only the strongest counts.
        if any(stem[:n] in kept for n in STEM_LENGTHS) or any(other.startswith(stem) for other in kept):
            continue
        kept[stem] = INSULT, math.log((row["toxic"] + 0.5) / (bad + 1)) - math.log((row["clean"] + 0.5) / (good + 1))
    known = lambda word: any(word[:n] in kept for n in STEM_LENGTHS)
    return ToxicityModel(prior, kept | {word: entry for word, entry in listed.items() if not known(word)})


def score_toxicity(df: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_clauses`` to every row.

    Whole texts are read. A missing or empty text has no clauses and gets the
    prior probability. Columns of ``df`` that have these names stay, and the
    added one gets an underscore behind its name.
    """
    @F.pandas_udf("score double, clauses int")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = _finder(model)
        for texts in batches:
            found = [score_text(value or "", model, finder) for value in texts]
            yield pd.DataFrame({"score": np.array([s for s, _ in found], float),
                                "clauses": np.array([n for _, n in found], np.int32)})

    return df.withColumn("_toxicity", score(F.col(text))).select(
        "*", F.col("_toxicity.score").alias(new_name(df, "toxicity")),
        F.col("_toxicity.clauses").alias(new_name(df, "toxic_clauses"))
    ).drop("_toxicity")


def document_toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Learn from labelled documents; a fifth of them, chosen by id, is kept for testing."""
    labels = (spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
              .where((id_remainder("doc_id", 5) != 0) & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    return learn_toxicity(docs.select("doc_id", "text").join(bounded_broadcast(labels, TRAINING_TEXTS), "doc_id"),
                          "text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by its text alone."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs.select("doc_id", "text"), "text", document_toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_clauses")
