"""Licence statements in texts, found by ordered signature rules.

The rules (``license_rules.txt``) are regular expressions over the text's
words. A rule runs only where its keyword stands. Where one detection lies
inside another, the earlier rule's stays; so "apache license version 2 0" is
not reported as an unversioned licence too. Plain phrases are reported at every
place, whatever the rules find there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import binary_list, read_documents, text_bytes

# How surely a detection of each kind means that the text is under this licence.
CONFIDENCE = {"wording": 0.95, "identifier": 0.9, "name": 0.7}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Parts that many rules share.
SHORTHANDS = {
    "{v}": r"(?:version |ver |v ?)?",
    "{any}": r"(?:[^ ]+ ){0,4}",
    "{the}": r"(?:the (?:terms of the )?)?",
    "{by}": r"(?:licensed|released|distributed|available|published|provided|covered|offered) (?:under|by) ",
}
# ASCII letters and digits and all bytes beyond ASCII make words; everything else parts them.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
FOUND_TYPE = pa.struct([("words", pa.int64()), ("places", pa.list_(pa.struct([
    ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("phrase", pa.bool_()),
    ("confidence", pa.float64())])))])
FOUND_SQL = "words long, places array<struct<label:string,start:long,end:long,phrase:boolean,confidence:double>>"


@dataclass(frozen=True)
class Signature:
    """Text that matches ``pattern`` (whole words) names ``label``; every match holds ``keyword``."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def read_signatures(text: str | None = None) -> tuple[Signature, ...]:
    """Rules in order of priority from lines ``label | keyword | pattern`` under headings such as ``[name]``."""
    if text is None:
        text = files("loanlens.llm").joinpath("license_rules.txt").read_text("utf-8")
    found, kind = [], None
    for line in text.splitlines():
        if heading := re.fullmatch(r"\[(\w+)\]", line):
            kind = heading[1]
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(" | ", 2)
            for short, whole in SHORTHANDS.items():
                pattern = pattern.replace(short, whole)
            found.append(Signature(label, keyword, pattern, CONFIDENCE[kind]))
    return tuple(found)


def outermost(hits: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of (start, end, rule) the ones that no earlier rule's hit lies in or contains, by place.

    Equal hits of one rule count once.
    """
    kept: list[tuple[int, int, int]] = []
    group: list[tuple[int, int, int]] = []

    def settle() -> None:
        stay: list[tuple[int, int, int]] = []
        for start, end, rule in sorted(group, key=lambda hit: (hit[2], hit[0], hit[1])):
            if not any(s <= start and end <= e or start <= s and e <= end for s, e, _ in stay):
                stay.append((start, end, rule))
        kept.extend(sorted(stay))

    reach = 0
    for hit in sorted(hits):
        if group and hit[0] >= reach:  # nothing before reaches this far
            settle()
            group = []
        group.append(hit)
        reach = max(reach, hit[1])
    settle()
    return kept


class Scanner:
    """Finds phrases and signatures in texts."""

    def __init__(self, signatures: tuple[Signature, ...], phrases: dict[str, str]):
        whole = lambda pattern: re.compile(rb" (?:" + pattern.encode() + rb")(?= )")
        self.phrases = [(phrase.encode(), whole(re.escape(phrase)), label) for phrase, label in phrases.items()]
        self.signatures = signatures
        self.by_keyword: dict[bytes, list] = {}
        for rank, one in enumerate(signatures):
            self.by_keyword.setdefault(one.keyword.encode(), []).append((rank, whole(one.pattern)))

    def __call__(self, text: bytes) -> dict:
        words = text.translate(WORD_BYTES).split()
        line = b" " + b" ".join(words) + b" "
        hits = [(m.start(), m.end(), rank) for keyword, rules in self.by_keyword.items() if keyword in line
                for rank, pattern in rules for m in pattern.finditer(line)]
        places = [(start, end, self.signatures[rank].label, False, self.signatures[rank].confidence)
                  for start, end, rank in outermost(hits)]
        places += [(m.start(), m.end(), label, True, CONFIDENCE["name"]) for phrase, pattern, label in self.phrases
                   if phrase in line for m in pattern.finditer(line)]
        found, at, word = [], 0, 0
        for start, end, label, phrase, confidence in sorted(places):
            word, at = word + line.count(b" ", at, start), start
            found.append({"label": label, "start": word, "end": word + line.count(b" ", start, end), "phrase": phrase,
                          "confidence": confidence})
        return {"words": len(words), "places": found}


def license_places(text: str, signatures: tuple[Signature, ...] | None = None,
                   phrases: dict[str, str] | None = None) -> Column:
    """Licences named in a text column: a struct of its number of ``words`` and the ``places``.

    A place has ``label``, the words it spans (``start`` to before ``end``, from
    0), whether it is a plain ``phrase`` and its ``confidence``. Whole texts are
    read; a missing or empty one has no words and no places. Other columns of
    the table, whatever their names, are not touched.
    """
    signatures = read_signatures() if signatures is None else signatures
    phrases = PHRASES if phrases is None else phrases

    @F.arrow_udf(FOUND_SQL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(signatures, phrases)
        for texts in batches:
            yield pa.array([scanner(value) for value in binary_list(texts)], FOUND_TYPE)

    return scan(text_bytes(text))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: places of the plain phrases, all labels and the surest detection's confidence."""
    found = read_documents(spark, data_dir).select("doc_id", license_places("text").alias("found"))
    found = found.select("doc_id", "found.*").withColumn("base", F.filter("places", lambda place: place["phrase"]))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"), F.array_max(F.col("base")["start"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["confidence"]), F.lit(0.0)).alias("score"))
