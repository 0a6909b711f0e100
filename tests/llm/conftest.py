"""Small document tables with odd rows, built for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts() -> list[str | None]:
    """Made-up texts: words, copies, near copies, odd white space, other scripts, empty and missing ones."""
    rng = random.Random(5)
    words = ["ash", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan", "yew"]
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    near = [plain[3].replace("oak", "elm", 1), plain[3] + " ash", plain[4].upper(), plain[5], plain[5], plain[5]]
    odd = [None, None, "", " ", "\n\n", "a", "A", "É é ß İ", "two words", "tab\tand\x0bline\r\nends", "🙂 🙂🙂 end",
           "▁ under ▁", "x" * 3000, " ".join(["oak"] * 5000), "  two  spaces  ", "\x00 zero"]
    return plain + near + odd


@pytest.fixture(scope="session")
def rows():
    return [(i, text, ["en", "fr", None][i % 3], "made", len(text or "")) for i, text in enumerate(invented_texts())]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def strange_docs(spark):
    """Repeated rows, missing ids and columns whose names the operators use themselves."""
    text = "key and text and rules"
    values = [(1, text, 5, "k", 0.5), (1, text, 5, "k", 0.5), (None, text, None, None, None), (None, None, 1, "", 1.0)]
    return spark.createDataFrame(values, "doc_id long, text string, key long, rules string, spans double")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
