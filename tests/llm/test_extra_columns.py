"""Columns of the input that are called like an operator's own come out unchanged, beside the added ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanlens.llm.secret_scan import Rule, find_secrets, redact_secrets
from loanlens.llm.sharding import assign_shards
from loanlens.llm.toxicity import learn_toxicity, score_toxicity

OWN_NAMES = ("toxicity", "toxic_clauses", "spans", "Shard", "slot", "row_number")


@pytest.fixture(scope="module")
def named_docs(spark, docs):
    return docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in OWN_NAMES])


def test_operators_keep_columns_of_their_names(spark, named_docs):
    no_labels = spark.createDataFrame([], "text string, toxic int")
    results = {
        "toxicity_": score_toxicity(named_docs, "text", learn_toxicity(no_labels, "text", "toxic")),
        "spans_": find_secrets(named_docs, "doc_id", "text"),
        "slot_": assign_shards(named_docs, ["doc_id"], 4),
    }
    for added, result in results.items():
        assert added in result.columns
        kept = result.select(named_docs.columns)
        assert kept.exceptAll(named_docs).isEmpty() and named_docs.exceptAll(kept).isEmpty()


def test_pipeline_stages_keep_extra_columns(spark, named_docs, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = named_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == named_docs.columns
    assert found.count() > 0 and found.exceptAll(named_docs).isEmpty()


def test_hundreds_of_rules_with_many_trigrams(spark):
    """Made-up tokens, one rule for each of 200 vendors; a few rules have no trigrams of their own."""
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(200)]
    rules = tuple(Rule(name, f"{name}_[0-9]+", 0, 10) for name in names) + (Rule("digits", "[0-9]+", 0, 12),)
    texts = [f"first {name}_{i:05d} then {names[i - 1]}_1 and {'7' * (i % 14)}" for i, name in enumerate(names)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_secrets(table, "doc_id", "text", rules).collect():
        i, text = row["doc_id"], texts[row["doc_id"]] or ""
        want = [(6, i, 6 + 13)] if i < 200 else []
        if i < 200 and i % 14 >= 12:
            want.append((len(text) - i % 14, 200, len(text)))
        assert [tuple(span) for span in row["spans"]] == want
    only_scans = find_secrets(table, "doc_id", "text", rules[-1:])
    assert only_scans.where(F.size("spans") > 0).count() == sum(i % 14 >= 12 for i in range(200))
    assert redact_secrets(only_scans, "text").where("text like '%[secret]%'").count() == sum(i % 14 >= 12 for i in range(200))
