"""Alignment of two tokenizers, against sets of token ends over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from loanlens.llm.token_alignment import (
    Aligner, ByteLevelTokenizer, PieceTokenizer, aligned_texts, document_alignment, link_strength,
)

NO_TOKENS = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def tokenizers(tokenizer_dir):
    return (ByteLevelTokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json")),
            PieceTokenizer(os.path.join(tokenizer_dir, "piece_bpe_32k.model")))


def ends(tokens: list[int], table: list[bytes]) -> dict[int, int]:
    at, found = 0, {}
    for place, token in enumerate(tokens):
        at += len(table[token])
        found[at] = place
    return found


def expected(texts: dict[int, str | None], a, b) -> dict[int, tuple]:
    """Whole texts tokenised at once; groups end where both sides have a token's end."""
    found, links = {}, {}
    for key, text in texts.items():
        ids_a = a.encode([f" {text}"])[0] if text else []
        ids_b = b.encode([text])[0] if text else []
        whole = f" {text}".encode()
        if not text or any(b"".join(side.bytes[i] for i in ids) != whole for side, ids in ((a, ids_a), (b, ids_b))):
            found[key] = links[key] = None
            continue
        ends_a, ends_b = ends(ids_a, a.bytes), ends(ids_b, b.bytes)
        both = sorted(set(ends_a) & set(ends_b))
        links[key] = [(ids_a[ends_a[at]], ids_b[ends_b[at]]) for at in both]
        parts, low_a, low_b = [], 0, 0
        for at in both:
            high_a, high_b = ends_a[at] + 1, ends_b[at] + 1
            parts.append(",".join(map(str, ids_a[low_a:high_a])) + "|" + ",".join(map(str, ids_b[low_b:high_b])))
            low_a, low_b = high_a, high_b
        found[key] = len(ids_a), len(ids_b), len(both), hashlib.sha256(";".join(parts).encode()).hexdigest()
    counts = Counter(pair for one in links.values() for pair in one or [])
    most = {}
    for (_, second), count in counts.items():
        most[second] = max(most.get(second, 0), count)
    return {key: NO_TOKENS if one is None else (
        *one[:3], len(links[key]), sum(counts[pair] == most[pair[1]] for pair in links[key]),
        sum(counts[pair] for pair in links[key]), one[3]) for key, one in found.items()}


def result(df, key: str) -> dict:
    return {row[key]: tuple(row[c] for c in (
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) for row in df.collect()}


def test_documents_against_whole_texts(spark, docs, rows, tokenizers, tmp_path):
    # Made-up texts with special tokens, the piece sign, control characters and runs of spaces.
    made = ["<|endoftext|> is text", "<s> and </s>", "a▁b c", "  three   gaps    ", " ", "    ", "\n \n", "naïve façade's",
            "x  <0x41> y", "tab\t\tand\x1cmore \x00", "ends in gaps  ", "x\n \ny\r\n  z", "a \n", "\n\n b\t c  \n\n  d", "e\u00a0 \u2003f", "日本語 テスト", "don't we'll 12345 3.14"]
    extra = [(1000 + i, text, None, "", 0) for i, text in enumerate(made)]
    docs.unionByName(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {row[0]: row[1] for row in rows + extra}
    assert result(document_alignment(spark, str(tmp_path)), "doc_id") == expected(texts, *tokenizers)


def test_a_task_forgets_stretches_without_changing_results(tokenizers):
    texts = [b"one two three", b"two a\xe2\x96\x81b", b"four five two", "é one".encode()]
    kept, forgetful = Aligner(*tokenizers), Aligner(*tokenizers)
    for text in texts * 2:
        one, two = kept([text])[0], forgetful([text])[0]
        forgetful.forget(after=1)
        assert [list(x) if hasattr(x, "tolist") else x for x in one] == [list(x) if hasattr(x, "tolist") else x for x in two]


def test_texts_aligned_together_do_not_change_each_other(tokenizers):
    # Made-up texts; the first ones end in white space, which must not join the next text's first space.
    texts = ["..12 ", "left open  ", "日本\t", "the end", "..12", "'s\n", "// more", "x \u00a0", " y"]
    found = Aligner(*tokenizers)([text.encode() for text in texts])
    alone = expected(dict(enumerate(texts)), *tokenizers)
    assert [(*one[:3], one[4]) for one in found] == [(*one[:3], one[6]) for one in alone.values()]


def test_frequent_and_rare_pairs_agree(spark, docs, tokenizer_dir, monkeypatch):
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = aligned_texts(docs, "doc_id", "text", *files)
    usual = result(link_strength(aligned, "doc_id"), "doc_id")
    monkeypatch.setattr("loanlens.llm.token_alignment.FREQUENT_PAIRS", 20)
    assert result(link_strength(aligned, "doc_id"), "doc_id") == usual


def test_odd_tables(spark, no_docs, strange_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_alignment(spark, f"{tmp_path}/none").count() == 0
    strange_docs.withColumnRenamed("key", "row").write.parquet(f"{tmp_path}/odd/documents.parquet")
    found = document_alignment(spark, f"{tmp_path}/odd").collect()
    assert sorted((row["doc_id"] or 0, row["n_a"]) for row in found) == [(0, 0), (0, 5), (1, 5), (1, 5)]
