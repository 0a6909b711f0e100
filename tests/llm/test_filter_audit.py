"""The filter audit against running every order of the filters over the rows."""

from __future__ import annotations

import re
from itertools import permutations

from loanlens.llm.filter_audit import document_filter_audit, filter_steps

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows) -> list[tuple]:
    """(source, id, letters of failed filters) of (id, text, source)."""
    found = []
    for doc_id, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
        found.append((source or "", doc_id, {name for name, failed in fails.items() if failed}))
    return found


def brute_force(rows, good: set, toxic: set) -> dict:
    found = failures(rows)
    out = {}
    for part in {source for source, *_ in found}:
        here = [(doc_id, fails) for source, doc_id, fails in found if source == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                removed = [one for one in left if name in one[1]]
                left = [one for one in left if name not in one[1]]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in fails for _, fails in here) - len(removed),
                    sum(fails == {name} for _, fails in here), sum(i in good for i, _ in removed),
                    sum(i in toxic for i, _ in removed)]
        for (source, order, step), values in out.items():
            if source == part:
                values.append(shapley[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


def test_every_order_against_brute_force(spark, docs, rows, tmp_path):
    # Made-up texts: long enough ones, shouting, signs, copies across sources and rows without an id.
    many = " ".join(f"word{i}" for i in range(250))
    made = [(many, "a"), (many, "b"), (many, None), (many + " #", "a"), (many.upper(), "b"), (many + " #", "b"),
            ("x " * 300, "a"), (" ".join(f"w{i}" for i in range(100)) + " w1" * 100, "")]
    extra = [(1000 + i, text, None, source, 0) for i, (text, source) in enumerate(made)] + [(None, many, None, "a", 0)] * 2
    docs.unionByName(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1000, 1, 0), (1001, 1, 1), (1004, 0, 1), (1004, 1, None), (5, None, 1), (None, 1, 1), (9999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {tuple(row)[:3]: tuple(row)[3:] for row in document_filter_audit(spark, str(tmp_path)).collect()}
    assert got == brute_force([(row[0], row[1], row[3]) for row in rows + extra], {1000, 1001, 1004}, {1001, 1004, 5})


def test_other_filters_and_empty_tables(spark):
    schema = "removed string, x boolean, y boolean, lost boolean"
    rows = spark.createDataFrame([("p", True, True, True), ("p", True, None, None), ("p", False, True, False),
                                  ("p", False, False, True)], schema)
    found = {(row["filter_order"], row["step"]): row for row in filter_steps(rows, "removed", ["x", "y"], {"gone": "lost"}).collect()}
    assert [found[key]["removed"] for key in (("xy", 1), ("xy", 2), ("yx", 1), ("yx", 2))] == [2, 1, 2, 1]
    assert {row["shapley"] for row in found.values()} == {3} and found["xy", 1]["gone"] == 1
    assert filter_steps(rows.limit(0), "removed", ["x", "y"], {}).count() == 0
