"""Exact and approximate quantiles that scale with the data.

``exact_quantiles`` never holds a group's raw values in one buffer: values
are first counted per (group, value) with map-side partial aggregation —
stage durations are 2-decimal numbers, so that histogram is far smaller than
the rows — and the quantile positions are then read off running counts over
the histogram. The result equals the sort-based definition: linear
interpolation between the sorted values at position ``q·(n − 1)``; the
median is the mean of the two middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """One row per group with the exact quantiles of non-null ``value``.

    ``quantiles`` maps output column names to probabilities in [0, 1].
    ``n_values`` counts the non-null values and ``n_rows`` all rows of the
    group; quantiles are null when a group has rows but no values.
    """
    keys = list(keys)
    # Null values stay in the histogram as one bucket so the group's row
    # count is known, but they take no quantile position.
    hist = (df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_c", F.when(F.col("_v").isNotNull(), F.col("_rows")).otherwise(F.lit(0))))
    order = Window.partitionBy(*keys).orderBy("_v") if keys else Window.orderBy("_v")
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    hist = hist.withColumns({
        "_after": F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_c").over(whole),
    }).withColumn("_before", F.col("_after") - F.col("_c"))
    aggs = [F.first("_n").alias("_n"), F.sum("_rows").alias("n_rows")]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_before") <= lo) & (lo < F.col("_after"))
        covers_hi = (F.col("_before") <= hi) & (hi < F.col("_after"))
        aggs += [F.max(F.when(covers_lo, F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(covers_hi, F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    grouped = hist.groupBy(*keys).agg(*aggs) if keys else hist.agg(*aggs)
    out = grouped.select(*keys, "_n", "n_rows", *[
        (F.col(f"_{name}_lo") + F.col(f"_{name}_frac") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")))
        .alias(name) for name in quantiles])
    return out.withColumnRenamed("_n", "n_values")


def fine_quantiles(df: DataFrame, value: str, keys: list[str], quantiles: dict[str, float],
                   width: float = 0.01) -> DataFrame:
    """Exact quantiles of values that hardly repeat; one row per group with a value.

    Values are first counted in bins of ``width``, which tells the bins that
    hold the wanted positions. Only the values of those bins are then sorted,
    each bin by itself, so no task sorts a whole group. Keys must not be null.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"),
                                                     F.floor(F.col(value) / F.lit(width)).alias("_bin"))
    bins = rows.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumns({"_before": F.sum("_c").over(upto) - F.col("_c"),
                             "_n": F.sum("_c").over(Window.partitionBy(*keys))})
    place = {name: F.lit(float(q)) * (F.col("_n") - F.lit(1)) for name, q in quantiles.items()}
    ends = [end(p) for p in place.values() for end in (F.floor, F.ceil)]
    wanted = bins.where(F.exists(F.array(*ends), lambda at: (F.col("_before") <= at) & (at < F.col("_before") + F.col("_c"))))
    inside = Window.partitionBy(*keys, "_bin").orderBy("_v")
    sorted_rows = (rows.join(wanted.drop("_c"), [*keys, "_bin"])
                   .withColumn("_at", F.col("_before") + F.row_number().over(inside) - F.lit(1)))
    aggs = [F.first("_n").alias("_n")]
    for name, at in place.items():
        aggs += [F.max(F.when(F.col("_at") == end(at), F.col("_v"))).alias(f"_{name}_{side}")
                 for side, end in (("lo", F.floor), ("hi", F.ceil))]
    found = sorted_rows.groupBy(*keys).agg(*aggs)
    return found.select(*keys, F.col("_n").alias("n_values"), *[
        (F.col(f"_{name}_lo") + (at - F.floor(at)) * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
        for name, at in place.items()])


def median_of(df: DataFrame, value: str, keys: list[str], name: str = "median") -> DataFrame:
    return exact_quantiles(df, value, keys, {name: 0.5})
