"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written to the shared folder and read back as the next stage's documents. All
stages but the last keep the columns of the documents table. Missing texts
count as empty ones, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import id_remainder, new_name, read_documents
from loanlens.llm.exact_dedup import digest_column, resolve_duplicates
from loanlens.llm.packing import packed_documents
from loanlens.llm.secret_scan import find_secrets, redact_secrets
from loanlens.llm.simhash import fingerprint_column, near_duplicate_groups
from loanlens.llm.toxicity import document_toxicity_model, score_toxicity
from loanlens.session import materialize
from loanlens.sources.tables import bounded_broadcast

TOXIC_FROM = 0.5
# Ids that may be broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = document_toxicity_model(spark, docs, data_dir)
    return score_toxicity(docs, "text", model).where(F.col(new_name(docs, "toxicity")) < TOXIC_FROM).select(docs.columns)


def _kept_only(docs: DataFrame, decided: DataFrame, mark: F.Column) -> DataFrame:
    """Documents whose own text is ``kept``; of rows that agree in id and mark one stays.

    ``decided`` holds ``doc_id``, ``mark`` and ``kept`` of every row; the column
    ``mark`` computes the same mark from a document's text. Few ids are dropped,
    missing or repeated, so these are looked up in the documents rather than all
    documents being shuffled, and only texts of repeated ids are marked again.
    """
    spark = docs.sparkSession
    decided = materialize(spark, decided.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_its"), "kept"),
                          "decided_rows")
    ids = materialize(spark, decided.groupBy("_id").agg(
        F.max("kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1"), "decided_ids")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    others = docs.join(bounded_broadcast(ids, BROADCAST_IDS), same, "left_anti")
    several = bounded_broadcast(ids.where("_kept").select(F.col("_id").alias("doc_id")), BROADCAST_IDS)
    staying = decided.where("kept").join(several, same, "left_semi").distinct()
    repeated = docs.join(several.withColumnRenamed("doc_id", "_id"), same, "left_semi").withColumn("_mark", mark)
    repeated = repeated.join(bounded_broadcast(staying, BROADCAST_IDS), same & (F.col("_mark") == F.col("_its")), "left_semi")
    return others.unionByName(repeated.dropDuplicates(["doc_id", "_mark"]).drop("_mark"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id."""
    found = resolve_duplicates(docs, "doc_id", "text", id_remainder("doc_id", 2) == 1)
    return _kept_only(docs, found.withColumnRenamed("digest", "mark"), digest_column("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    found = near_duplicate_groups(docs, "doc_id", "text", shingle=3, radius=2)
    return _kept_only(docs, found.withColumnRenamed("fingerprint", "mark"), fingerprint_column("text", shingle=3))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    spans = new_name(docs, "spans")
    masked = redact_secrets(find_secrets(docs, "doc_id", "text"), "text", spans=spans)
    return masked.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
