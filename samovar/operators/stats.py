"""Distribution statistics computed as aggregations.

Box-plot statistics and histograms first collapse the input to one row per
(group, value) with its multiplicity.  That partial aggregation happens
before any shuffle, so a group that holds a third of all rows costs no more
than its number of distinct values, and exact quantiles stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.operators.joins import null_safe_on
from samovar.operators.ranges import sum_in_group
from samovar.session import cut_lineage

# Up to so many distinct values, over all groups, one task may hold a group's.
ONE_TASK_ROWS = 1_000_000


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per (keys, non-null value) with its multiplicity ``_w``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def group_quantiles(counts: DataFrame, keys: list[str], value: str, weight: str, shares: tuple[float, ...], max_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """Exact quantiles per group, ``q0``, ``q1``, ... for each of ``shares``, and ``n``, the sum of weights.

    ``counts`` has one row per group and distinct value.  Quantiles
    interpolate linearly between order statistics (position p·(n−1)).  A table
    of at most ``max_rows`` rows is aggregated per group.  In a larger one each
    value gets its rank from sums over sorted partitions, and only the values
    next to the wanted positions are picked, so a group of any number of
    values is never in one task.
    """
    if counts.count() <= max_rows:
        quantiles = F.percentile(F.col(value), list(shares), F.col(weight))
        found = counts.groupBy(*keys).agg(quantiles.alias("_q"), F.sum(weight).alias("n"))
        return found.select(*keys, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(shares))], "n")
    ranked = sum_in_group(counts, keys, [F.col(value)], weight, "_rank")
    holds = lambda rank: (F.col("_rank") <= rank) & (rank < F.col("_rank") + F.col(weight))
    picks, out = [], []
    for i, share in enumerate(shares):
        at = F.lit(share) * (F.col("_rank_of") - 1)
        picks += [F.max(F.when(holds(end(at)), F.col(value))).alias(f"_{side}{i}") for side, end in (("low", F.floor), ("high", F.ceil))]
        at = F.lit(share) * (F.col("n") - 1)
        out.append((F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (at - F.floor(at))).alias(f"q{i}"))
    return ranked.groupBy(*keys).agg(*picks, F.max("_rank_of").alias("n")).select(*keys, *out, "n")


def box_stats(df: DataFrame, keys: list[str], value: str, max_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """Quartiles, 1.5 × IQR whiskers and outlier count per group.

    Quartiles interpolate linearly between order statistics (position
    p·(n−1)).  A whisker ends at the furthest data value inside its fence
    but never inside the box.  Output columns: keys, q1, median, q3,
    whisker_low, whisker_high, outliers, n.  Groups without values are
    absent.
    """
    # Read for the count, the quartiles and the whiskers.
    vc = cut_lineage(value_counts(df, keys, value).withColumn("_v", F.col(value).cast("double")))
    quart = group_quantiles(vc, keys, "_v", "_w", (0.25, 0.5, 0.75), max_rows)
    quart = quart.select(*keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "n").withColumn(
        "_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    ).withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    q = quart.alias("q")
    v = vc.alias("v")
    joined = v.join(q, null_safe_on(v, q, keys), "inner")
    agg = joined.groupBy(*[F.col(f"q.{k}").alias(k) for k in keys]).agg(
        F.first("q.q1").alias("q1"),
        F.first("q.median").alias("median"),
        F.first("q.q3").alias("q3"),
        F.least(F.first("q.q1"), F.min(F.when(F.col("v._v") >= F.col("q._lo"), F.col("v._v")))).alias(
            "whisker_low"
        ),
        F.greatest(F.first("q.q3"), F.max(F.when(F.col("v._v") <= F.col("q._hi"), F.col("v._v")))).alias(
            "whisker_high"
        ),
        F.sum(F.when((F.col("v._v") < F.col("q._lo")) | (F.col("v._v") > F.col("q._hi")), F.col("v._w")).otherwise(0))
        .cast("bigint")
        .alias("outliers"),
        F.first("q.n").cast("bigint").alias("n"),
    )
    return agg


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from min to max.

    Bin i covers [lo + i·w, lo + (i+1)·w); the last bin also holds the
    maximum.  Equal bounds widen to lo − 0.5 … hi + 0.5.  Every bin is
    reported, empty ones with n = 0, so n sums to the non-null count.
    Output: bin int, lower double, upper double, n bigint.
    """
    # Distinct values with their counts: small, and read three times below.
    vc = cut_lineage(value_counts(df, [], value).withColumn("_v", F.col(value).cast("double")))
    bounds = vc.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    lo = bounds.select("lo").scalar()
    width = bounds.select((F.col("hi") - F.col("lo")) / F.lit(bins)).scalar()
    # First guess from the scaled offset, then one step of correction so that
    # the bin agrees with its edges lo + i·w even where the division rounds.
    guess = F.least(F.floor((F.col("_v") - lo) / width).cast("int"), F.lit(bins - 1))
    fixed = (
        F.when(F.col("_v") < lo + F.col("_g") * width, F.col("_g") - 1)
        .when((F.col("_v") >= lo + (F.col("_g") + 1) * width) & (F.col("_g") < bins - 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counted = (
        vc.withColumn("_g", guess)
        .select(F.greatest(fixed, F.lit(0)).alias("bin"), "_w")
        .groupBy("bin")
        .agg(F.sum("_w").alias("_n"))
    )
    frame = vc.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counted, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"),
    )


def exact_quantile(df: DataFrame, value: str, p: float) -> Column:
    """Exact quantile of a column by linear interpolation (position p·(n−1)),
    as a scalar column; nulls are ignored and an empty column gives null.

    No task ever holds all values: the values are sorted across the cluster
    (range partitioning), each gets its position from per-partition
    offsets, and only the one or two order statistics around p·(n−1) are
    read back.
    """
    from samovar.operators.changes import assign_ids

    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_x"))
    # Materialized: positions come from a nondeterministic id and are then
    # read twice (count and pick).
    ranked = cut_lineage(assign_ids(values.orderBy("_x"), 0, id_col="_rank"))
    n = ranked.select(F.count(F.lit(1))).scalar()
    at = F.lit(p) * (n - 1)
    low, high = F.floor(at), F.ceil(at)
    picked = ranked.where((F.col("_rank") == low) | (F.col("_rank") == high)).agg(
        F.max(F.when(F.col("_rank") == low, F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_rank") == high, F.col("_x"))).alias("_hi"),
    )
    return picked.select(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (at - low)).scalar()


def approx_quartiles(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median and q3 per group with a bounded-memory sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, so its
    memory does not grow with the group; the rank error is at most
    1/accuracy of n.  n is exact.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "n")
    )


def share_of_total(count_col: str, within: list[str] | None = None) -> Column:
    """Percent of ``count_col`` in the sum over the partition ``within``.

    Meant for already aggregated rows only: without ``within`` the window
    is a single partition.
    """
    window = Window.partitionBy(*(within or []))
    return F.col(count_col) / F.sum(count_col).over(window) * 100.0


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even on the scaled value.

    ``rint(x * 10^d) / 10^d``: 1.015 becomes 1.01 because 101.5 (really
    101.49999...) rounds to 101.
    """
    scale = float(10**digits)
    return F.rint(col * scale) / scale


def rank_desc(value: str) -> Column:
    """Rank 1 for the largest value; ties share the lowest rank, nulls last.

    The window has no partition, so use it on small aggregates only.
    """
    return F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())).cast("int")
