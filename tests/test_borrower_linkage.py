"""Links between applications of one borrower: planted returns are found, chance look-alikes are not."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from loanlens import jobs
from loanlens.operators import borrower_linkage as links

STATUSES = ("Funded", "Funded", "Funded", "Fallout")


def random_files(rng: random.Random, n: int) -> list[dict]:
    """Made-up applications of strangers."""
    files = []
    for i in range(n):
        amount = float(rng.randrange(150, 900)) * 1000
        files.append(dict(
            loan_id=f"LN{i:06d}", application_date=dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(700), hours=9),
            status=rng.choice(STATUSES), geo_id=f"G{rng.randrange(3)}", branch_id=f"B{rng.randrange(3)}",
            loan_type=rng.choice(["Conventional", "FHA", "VA"]), loan_purpose=rng.choice(["Purchase", "Rate/Term Refi"]),
            property_type=rng.choice(["Condo", "Single Family", "Townhouse"]), occupancy=rng.choice(["Primary Residence", "Investment"]),
            employment_type=rng.choice(["W2", "Self-Employed", None]), loan_amount=amount,
            appraised_value=float(round(amount * rng.uniform(1.05, 1.6))), fico=rng.choice([None, *range(600, 820)]), dti=rng.uniform(20, 50)))
    return files


def returned(rng: random.Random, file: dict, number: int) -> dict:
    """The same made-up borrower some weeks later, with another product, a changed amount and somewhat better figures."""
    return file | dict(
        loan_id=f"RE{number:06d}", application_date=file["application_date"] + dt.timedelta(days=rng.randrange(20, 80)),
        status="Funded", loan_type=rng.choice(["Conventional", "FHA", "VA"]), loan_amount=file["loan_amount"] * rng.choice([0.95, 0.98, 1.0, 1.04]),
        fico=file["fico"] and file["fico"] + rng.randrange(2, 25), dti=file["dti"] - rng.uniform(0.5, 4.5))


def test_planted_returns_are_found(spark, build_tables):
    rng = random.Random(7)
    files = random_files(rng, 4000)
    first = rng.sample([f for f in files if f["status"] == "Fallout"], 120)
    again = [returned(rng, f, i) for i, f in enumerate(first)]
    found = jobs.borrower_linkage(spark, build_tables(mortgage_loans=files + again)).collect()
    planted = {(b["loan_id"], a["loan_id"]) for a, b in zip(first, again)}
    hits = sum((r["loan_id"], r["earlier_loan_id"]) in planted for r in found)
    assert hits >= 0.9 * len(planted)
    assert hits >= 0.9 * len(found)
    # Stated probabilities agree with how often links are right.
    assert sum(r["match_probability"] for r in found) == pytest.approx(hits, rel=0.1)


def test_strangers_are_not_linked(spark, build_tables):
    assert jobs.borrower_linkage(spark, build_tables(mortgage_loans=random_files(random.Random(3), 3000))).count() <= 6


def test_every_close_pair_is_compared_once(spark, build_tables):
    files = random_files(random.Random(5), 400)
    for broken, column in enumerate(("loan_amount", "appraised_value", "geo_id", "fico", "dti", "property_type")):
        files[broken][column] = None
    files[10]["loan_amount"] = 0.0
    table = spark.read.parquet(build_tables(mortgage_loans=files) + "/mortgage_loans.parquet")
    got = [(r["earlier_loan_id"], r["loan_id"]) for r in links.candidate_pairs(links.compared_files(table), 180).collect()]

    def near(a, b, c, share):
        return bool(a[c] and b[c]) and math.fabs(a[c] - b[c]) / max(a[c], b[c]) <= share

    want = {(a["loan_id"], b["loan_id"]) for a in files for b in files
            if a["status"] == "Fallout" and a is not b and 1 <= abs((b["application_date"] - a["application_date"]).days) <= 180
            and any(all(a[c] is not None and a[c] == b[c] for c in equal) and near(a, b, amount, share)
                    for equal, amount, share in links.PAIRINGS.values())}
    assert len(got) == len(set(got)) and set(got) == want and want


def test_empty_table(spark, build_tables):
    assert jobs.borrower_linkage(spark, build_tables()).count() == 0
