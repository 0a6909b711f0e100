"""Licence detection on made-up texts, against a plain search for the phrases."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from loanlens.llm.license_scan import PHRASES, Scanner, document_licenses, license_places, outermost, read_signatures

SIGNATURES = read_signatures()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels(text: str) -> list[str]:
    return [place["label"] for place in Scanner(SIGNATURES, {})(text.encode())["places"]]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("(GNU General Public License v3 or later)", ["gpl-3.0-or-later"]),
    ("see https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa-4.0"]),
    ("BSD 3-Clause License; also MIT license", ["bsd-3-clause", "mit"]),
    ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
    ("the submit licence and the licensed plumber", []),
    ("", []),
])
def test_known_statements(text, expected):
    assert labels(text) == expected


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(SIGNATURES).flatmap(lambda rule: st.tuples(st.just(rule), st.from_regex(rule.pattern, fullmatch=True))))
def test_every_match_of_a_rule_holds_its_keyword(drawn):
    rule, text = drawn
    assert rule.keyword in text


def test_earlier_rules_win_over_detections_inside_or_around():
    assert outermost([(0, 9, 2), (2, 5, 0), (6, 8, 1)]) == [(2, 5, 0), (6, 8, 1)]
    assert outermost([(0, 5, 1), (3, 9, 0), (9, 12, 3), (9, 12, 2)]) == [(0, 5, 1), (3, 9, 0), (9, 12, 2)]
    assert outermost([]) == []


def phrase_places(text: str) -> list[tuple[int, str]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_documents_against_a_plain_search(spark, docs, rows, tmp_path):
    # Texts made up for the test, with phrases broken over lines, joined, repeated and inside other words.
    made = ["The MIT\nLicense. mit-license", "cc by cc-by CC BY-NC 4", "GNU General Public License", "submit license",
            "apache license " * 3000, "éapache license", "[mit] license", "MIT\x00LICENSE"]
    extra = [(1000 + i, text, None, "", 0) for i, text in enumerate(made)]
    folder = str(tmp_path)
    docs.unionByName(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{folder}/documents.parquet")
    found = {row["doc_id"]: row for row in document_licenses(spark, folder).collect()}
    assert len(found) == len(rows) + len(extra)
    for doc_id, text, *_ in rows + extra:
        row, places = found[doc_id], phrase_places(text or "")
        assert row["n_words"] == len(WORD.findall((text or "").lower()))
        starts = [start for start, _ in places]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (
            len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_other_columns_and_empty_tables(spark, no_docs, strange_docs):
    found = strange_docs.select("*", license_places("text").alias("places_found"))
    assert found.drop("places_found").exceptAll(strange_docs).count() == 0
    assert found.where(F.col("text").isNull()).first()["places_found"]["words"] == 0
    assert no_docs.select(license_places("text")).count() == 0
