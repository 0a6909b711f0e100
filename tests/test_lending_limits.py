"""Discovered lending limits against a plain search over the loans."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.plans.lending_limits import MEASURES, TRAITS


def plain_rules(loans: pd.DataFrame) -> dict:
    for name in ("occupancy", "property_type"):
        loans[name] = loans[name].str.strip().str.title()
    masks = {(f"{name}={value}",): (loans[name] == value).to_numpy() for name in TRAITS for value in loans[name].dropna().unique()}
    singles = list(masks)
    order = list(TRAITS)
    trait = lambda one: order.index(one[0].split("=")[0])
    masks |= {(a + b if trait(a) < trait(b) else b + a): masks[a] & masks[b] for a, b in combinations(singles, 2) if trait(a) != trait(b)}
    found = {}
    for measure in MEASURES:
        values = loans[measure].to_numpy(float)
        known = ~np.isnan(values)
        for parts, mask in masks.items():
            own = np.sort(values[mask & known])
            if len(own) < 100:
                continue
            few = len(own) * 0.01
            top = next(v for v in own if (own > v).sum() <= few)
            bottom = next(v for v in own[::-1] if (own < v).sum() <= few)
            for bound, limit, past in (("max", top, values > top), ("min", bottom, values < bottom)):
                rests = [np.ones(len(values), bool)] if len(parts) == 1 else [masks[(part,)] for part in parts]
                outside = [past[rest & ~mask & known] for rest in rests]
                if all(not len(one) or one.mean() > 0.05 for one in outside):
                    found[" & ".join(parts), measure, bound] = limit, len(own), int(past[mask & known].sum())
    return found


def test_rules_equal_a_plain_search(spark, small_dir):
    want = plain_rules(pd.read_parquet(os.path.join(small_dir, "mortgage_loans.parquet")))
    got = {tuple(row)[:3]: tuple(row)[3:] for row in jobs.lending_limit_discovery(spark, small_dir).collect()}
    assert want and got == want
    run = jobs.export.latest_run(spark, f"{jobs.work_dir(spark)}/lending_limits")["run"]
    breakers = spark.read.parquet(f"{run}/breakers").groupBy("condition", "measure", "bound").agg(F.count("*").alias("n")).collect()
    assert {tuple(row)[:3]: row["n"] for row in breakers} == {key: n for key, (_, _, n) in want.items() if n}
