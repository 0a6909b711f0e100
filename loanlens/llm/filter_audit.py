"""Audit of quality filters that run one after another: what each removes, and what it would remove alone.

Filters overlap, so the count a filter removes depends on its place in the
order. Rows are counted once by the set of filters that they fail. What any
coalition of filters removes is a sum of these counts, and two coalitions that
differ by one filter give that filter's step. A filter's fair share, its mean
over all orders, comes from the potential of the removal game: the grand
coalition's potential minus the potential without the filter.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents
from loanlens.session import materialize

# Each filter doubles the coalitions and multiplies the orders.
MOST_FILTERS = 6
WORD_GAP = r"[\x20\x09-\x0D]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four rules of thumb; a missing text counts as an empty one.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.length(text) - F.length(F.translate(text, LETTERS, ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def repeats_smaller_id(rows: DataFrame, key: str, digest: str, name: str) -> DataFrame:
    """Add the boolean ``name``: whether a row with a smaller key has the same digest.

    All rows of a digest but those with its smallest key do. So each digest's
    smallest key is looked up by key and digest together, and a text with very
    many copies meets in no single task. Rows without a key repeat nothing.
    """
    first = rows.where(F.col(key).isNotNull()).groupBy(F.col(digest).alias("_digest")).agg(F.min(key).alias("_first"))
    found = rows.join(first, (F.col(key) == F.col("_first")) & (F.col(digest) == F.col("_digest")), "left")
    return found.withColumn(name, F.col(key).isNotNull() & F.col("_first").isNull()).drop("_digest", "_first")


def filter_steps(rows: DataFrame, part: str, filters: list[str], lost: dict[str, str]) -> DataFrame:
    """What each filter does at each place of every order, for every value of ``part``.

    ``filters`` are boolean columns, true where a row fails; their names have
    one letter. ``lost`` maps names of results to boolean columns whose true
    rows are counted when removed. Returns one row per ``part``,
    ``filter_order`` and ``step`` with ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fails here, gone before), ``unique_fails`` (fails
    nothing else), the counts of ``lost`` and ``shapley``: what the filter
    removes, summed over all orders. A table without rows gives none.
    """
    if len(filters) > MOST_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"give at most {MOST_FILTERS} filters with names of one letter")
    bits = [1 << i for i in range(len(filters))]
    every = sum(bits)
    fails = reduce(Column.__add__, [F.when(F.col(name), bit).otherwise(0) for name, bit in zip(filters, bits)])
    cells = rows.groupBy(F.col(part).alias("part"), fails.alias("fails")).agg(
        F.count("*").alias("removed"), *[F.count_if(column).alias(name) for name, column in lost.items()])
    # A part has at most one cell for each coalition.
    parts = cells.groupBy("part").agg(F.sum("removed").alias("_all"), F.collect_list(
        F.struct("fails", "removed", *lost)).alias("_cells"))

    def removed_by_coalition(count: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(every)), lambda chosen: F.aggregate(
            "_cells", F.lit(0).cast("long"), lambda total, cell: total + F.when(
                cell["fails"].bitwiseAND(chosen) != 0, cell[count]).otherwise(0)))

    def add_potential(so_far: Column, chosen: Column) -> Column:
        """Potential of a coalition of n filters, times n!, so that it stays whole."""
        smaller = [F.when(chosen.bitwiseAND(F.lit(bit)) != 0, F.get(so_far, chosen - bit)).otherwise(0) for bit in bits]
        own = F.factorial(F.bit_count(chosen) - 1) * F.get(F.col("_removed"), chosen)
        return F.concat(so_far, F.array(own + reduce(Column.__add__, smaller)))

    counts = ["removed", *lost]
    parts = parts.select("part", "_all", *[removed_by_coalition(count).alias(f"_{count}") for count in counts])
    parts = parts.withColumn("_potential", F.aggregate(
        F.sequence(F.lit(1), F.lit(every)), F.array(F.lit(0).cast("long")), add_potential))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    place = [F.instr("filter_order", name) for name in filters]
    before = reduce(Column.__add__, [F.when(at < F.col("step"), bit).otherwise(0) for at, bit in zip(place, bits)])
    own = reduce(Column.__add__, [F.when(at == F.col("step"), bit).otherwise(0) for at, bit in zip(place, bits)])
    steps = steps.withColumns({"_before": before, "_own": own})
    value = lambda count, chosen: F.get(F.col(f"_{count}"), chosen)
    after, others = F.col("_before") + F.col("_own"), every - F.col("_own")
    gone = {count: value(count, after) - value(count, F.col("_before")) for count in counts}
    return steps.select(
        "part", "filter_order", "step", (F.col("_all") - value("removed", after)).alias("kept"),
        gone["removed"].alias("removed"), (value("removed", F.col("_own")) - gone["removed"]).alias("redundant"),
        (value("removed", F.lit(every)) - value("removed", others)).alias("unique_fails"),
        *[gone[count].alias(count) for count in lost],
        (value("potential", F.lit(every)) - len(filters) * value("potential", others)).alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five document filters audited for every source; documents without a source form the part ''.

    The fifth filter, E, drops texts that a document with a smaller id has too.
    Of repeated labels of one document, a single 1 is enough.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, data_dir).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[fails.alias(name) for name, fails in text_failures(F.col("text")).items()])
    rows = repeats_smaller_id(materialize(spark, rows, "filter_failures"), "doc_id", "digest", "E")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_steps(rows.join(labels, "doc_id", "left"), "source", list("ABCDE"),
                        {"good_lost": "good", "toxic_lost": "toxic"})
