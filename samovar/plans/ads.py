"""Advertising dashboard jobs over daily ad results.

Input: ``ad_daily``, one row per ad, day and breakdown level.  Rows of the
``overall`` level and of the ``geo`` level describe the same delivery at
two granularities, so every report reads one level only.  Exported files
repeat some rows exactly; a repeat counts once.

The studied period is a date range, filtered at the Parquet scan.  All
measures are ratios of sums (clicks / impressions, spend / impressions ×
1000) except ``cpm_mean``, the plain mean of the exported CPM.  Ranking
windows run over the per-country aggregate, a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.operators import changes, stats
from samovar.session import cut_lineage, work_dir
from samovar.sources.tables import read_table

PERIOD_START = dt.date(2021, 1, 1)
PERIOD_END = dt.date(2021, 1, 14)
GEO_LEVEL = "geo"
SPEND_TYPE = "decimal(28,2)"


def read_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_daily")


def load_daily(ad: DataFrame) -> DataFrame:
    """Distinct rows of the export (all columns compared, nulls equal)."""
    return ad.distinct()


def scope(ad: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, breakdown: str = GEO_LEVEL) -> DataFrame:
    """Distinct rows of one breakdown level in [start, end], country normalized.

    Repeats are removed on the raw columns first; then the country code is
    trimmed and upper-cased.
    """
    kept = ad.where(F.col("date").between(F.lit(start), F.lit(end)) & (F.col("breakdown_set") == breakdown)).distinct()
    return kept.withColumn("country_code", F.upper(F.trim(F.col("country_code"))))


def geo_rows(ad: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Scoped geo rows with a non-null ``country`` column."""
    return scope(ad, start, end, GEO_LEVEL).withColumnRenamed("country_code", "country").where(F.col("country").isNotNull())


def _ctr(clicks: Column, impressions: Column) -> Column:
    return F.try_divide(clicks.cast("double"), impressions.cast("double"))


def _cpm(spend: Column, impressions: Column) -> Column:
    return F.try_divide(spend.cast("double"), impressions.cast("double")) * 1000.0


def country_totals(rows: DataFrame) -> DataFrame:
    """Per country: spend, impressions, clicks, ctr, cpm_weighted, cpm_mean."""
    agg = rows.groupBy("country").agg(
        F.sum("spend").cast(SPEND_TYPE).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.avg("cpm").alias("cpm_mean"),
    )
    return agg.withColumn("ctr", _ctr(F.col("clicks"), F.col("impressions"))).withColumn(
        "cpm_weighted", _cpm(F.col("spend"), F.col("impressions"))
    )


def ranked_measure(totals: DataFrame, measure: str) -> DataFrame:
    """(country, measure, rank): rank 1 for the largest, ties share, nulls last."""
    return totals.select("country", measure, stats.rank_desc(measure).alias("rank"))


def cpm_by_country(totals: DataFrame) -> DataFrame:
    """Weighted and mean CPM per country, and the premium of the mean over
    the mean of the other countries' means (leave-one-out)."""
    everyone = Window.partitionBy()
    others_sum = F.sum("cpm_mean").over(everyone) - F.col("cpm_mean")
    others_n = F.count("cpm_mean").over(everyone) - 1
    others_mean = F.when(others_n > 0, others_sum / others_n)
    premium = (F.try_divide(F.col("cpm_mean"), others_mean) - 1.0) * 100.0
    return totals.select(
        "country", "cpm_weighted", "cpm_mean", premium.alias("premium_pct"), stats.rank_desc("cpm_mean").alias("rank")
    )


def country_dashboard(totals: DataFrame) -> DataFrame:
    """Every country measure with its rank, in one table."""
    return totals.select(
        "country", "spend", "impressions", "clicks", "ctr", "cpm_mean",
        stats.rank_desc("spend").alias("spend_rank"),
        stats.rank_desc("impressions").alias("impressions_rank"),
        stats.rank_desc("clicks").alias("clicks_rank"),
        stats.rank_desc("ctr").alias("ctr_rank"),
    )


def platform_split(rows: DataFrame) -> DataFrame:
    """Impressions, clicks, CTR and CPM by platform and by country × platform.

    Both levels come from one grouping-sets aggregation (a single shuffle);
    ``level`` tells them apart, since a null platform is a group of its own.
    """
    agg = rows.groupingSets([[F.col("platform")], [F.col("country"), F.col("platform")]], "country", "platform").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend").alias("_spend"),
        F.grouping("country").alias("_by_platform"),
    )
    return agg.select(
        F.when(F.col("_by_platform") == 1, F.lit("platform")).otherwise(F.lit("country_platform")).alias("level"),
        "country", "platform", "impressions", "clicks",
        _ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
        _cpm(F.col("_spend"), F.col("impressions")).alias("cpm"),
    )


def campaign_quadrants(rows: DataFrame) -> DataFrame:
    """Campaigns placed by CTR and CPM against the median campaign.

    grow: CTR above and CPM below the medians; review: the reverse; other:
    everything else, ties on a cut-off and missing values included.
    """
    per = cut_lineage(rows.groupBy("campaign_id").agg(
        F.sum("spend").cast(SPEND_TYPE).alias("spend"),
        F.sum("clicks").alias("_clicks"),
        F.sum("impressions").alias("_impr"),
    ).select(
        "campaign_id", "spend",
        _ctr(F.col("_clicks"), F.col("_impr")).alias("ctr"),
        _cpm(F.col("spend"), F.col("_impr")).alias("cpm"),
    ))
    # Exact medians without gathering every campaign into one task.
    ctr_cut = stats.exact_quantile(per, "ctr", 0.5)
    cpm_cut = stats.exact_quantile(per, "cpm", 0.5)
    quadrant = (
        F.when((F.col("ctr") > F.col("ctr_cut")) & (F.col("cpm") < F.col("cpm_cut")), F.lit("grow"))
        .when((F.col("ctr") < F.col("ctr_cut")) & (F.col("cpm") > F.col("cpm_cut")), F.lit("review"))
        .otherwise(F.lit("other"))
    )
    return per.withColumn("ctr_cut", ctr_cut).withColumn("cpm_cut", cpm_cut).select(
        "campaign_id", "spend", "ctr", "cpm", "ctr_cut", "cpm_cut", quadrant.alias("quadrant")
    )


def weekly_trend(rows: DataFrame, start: dt.date = PERIOD_START) -> DataFrame:
    """Impressions and CTR per week, country and platform, with the change
    from the week before; no change is reported across a missing week."""
    week = F.floor(F.datediff(F.col("date"), F.lit(start)) / 7).cast("int")
    per = rows.groupBy(week.alias("week"), "country", "platform").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    ).withColumn("ctr", _ctr(F.col("clicks"), F.col("impressions")))
    series = Window.partitionBy("country", "platform").orderBy("week")
    follows = F.lag("week").over(series) == F.col("week") - 1
    return per.select(
        "week", "country", "platform", "impressions", "clicks", "ctr",
        F.when(follows, F.col("impressions") - F.lag("impressions").over(series)).cast("bigint").alias("impressions_change"),
        F.when(follows, F.col("ctr") - F.lag("ctr").over(series)).alias("ctr_change"),
    )


def breakdown_consistency(ad: DataFrame) -> DataFrame:
    """Per day: impressions, clicks and spend of the ``overall`` level beside
    the sums of the ``geo`` level, and the gaps between them.

    The two levels describe the same delivery, so a report that mixes them
    counts it twice; this table shows how far they agree (the export does
    not promise that they do).  Exact repeats count once; a day present at
    one level only has nulls for the other.
    """
    rows = ad.where(F.col("breakdown_set").isin("overall", GEO_LEVEL)).distinct()
    level = F.col("breakdown_set") == "overall"
    per_day = rows.groupBy("date").agg(
        F.sum(F.when(level, F.col("impressions"))).cast("bigint").alias("overall_impressions"),
        F.sum(F.when(~level, F.col("impressions"))).cast("bigint").alias("geo_impressions"),
        F.sum(F.when(level, F.col("clicks"))).cast("bigint").alias("overall_clicks"),
        F.sum(F.when(~level, F.col("clicks"))).cast("bigint").alias("geo_clicks"),
        F.sum(F.when(level, F.col("spend"))).cast(SPEND_TYPE).alias("overall_spend"),
        F.sum(F.when(~level, F.col("spend"))).cast(SPEND_TYPE).alias("geo_spend"),
    )
    return per_day.select(
        "date",
        "overall_impressions", "geo_impressions",
        (F.col("overall_impressions") - F.col("geo_impressions")).alias("impressions_gap"),
        "overall_clicks", "geo_clicks",
        (F.col("overall_clicks") - F.col("geo_clicks")).alias("clicks_gap"),
        "overall_spend", "geo_spend",
        (F.col("overall_spend") - F.col("geo_spend")).cast(SPEND_TYPE).alias("spend_gap"),
    )


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables


def _totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_totals(geo_rows(read_ads(spark, base_dir)))


def load_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct export rows, stored partitioned by date."""
    out = work_dir(spark, "ads_load_daily")
    return changes.write_partitioned(load_daily(read_ads(spark, base_dir)), out, ["date"])


def platform_effect(rows: DataFrame, treated: str = "iphone", control: str = "android") -> DataFrame:
    """Per campaign, how many times as likely users of one platform click as those of the other.

    Platforms reach countries in different shares, and countries differ in how
    often people click.  So each country is compared within itself, and the
    comparisons are combined, weighted by their size (the Mantel-Haenszel risk
    ratio, with the 95% limits of Greenland and Robins).  ``crude_ratio``
    leaves the countries out of account.
    """
    on = lambda platform, value: F.coalesce(F.sum(F.when(F.col("platform") == platform, F.col(value))), F.lit(0)).cast("double")
    country = rows.where(F.col("platform").isin(treated, control)).groupBy("campaign_id", "country").agg(
        on(treated, "clicks").alias("a"), on(treated, "impressions").alias("n"), on(control, "clicks").alias("b"), on(control, "impressions").alias("m")
    )
    a, b, n, m = (F.col(c) for c in "abnm")
    part = lambda value: F.coalesce(F.sum(F.try_divide(value, n + m)), F.lit(0.0))
    spread = F.sum(F.try_divide((a + b) * n * m, (n + m) * (n + m)) - F.try_divide(a * b, n + m))
    total = country.groupBy("campaign_id").agg(
        part(a * m).alias("r"), part(b * n).alias("s"), spread.alias("spread"), *[F.sum(c).alias(f"all_{c}") for c in "abnm"]
    )
    variance = F.try_divide(F.col("spread"), F.col("r") * F.col("s"))
    error = 1.96 * F.sqrt(F.when(variance >= 0, variance))
    ratio = F.try_divide("r", "s")
    return total.select(
        "campaign_id", ratio.alias("ratio"), (ratio * F.exp(-error)).alias("low"), (ratio * F.exp(error)).alias("high"),
        F.try_divide(_ctr(F.col("all_a"), F.col("all_n")), _ctr(F.col("all_b"), F.col("all_m"))).alias("crude_ratio"),
    )


def platform_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of the platform on clicks in each campaign of the studied period."""
    return platform_effect(geo_rows(read_ads(spark, base_dir)).where("country != ''"))


def scope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scope(read_ads(spark, base_dir)).select(
        "date", "campaign_id", "ad_id", "spend", "clicks", "impressions", "platform", "country_code"
    )


def spend_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranked_measure(_totals(spark, base_dir), "spend")


def impressions_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranked_measure(_totals(spark, base_dir), "impressions")


def clicks_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranked_measure(_totals(spark, base_dir), "clicks")


def ctr_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranked_measure(_totals(spark, base_dir), "ctr")


def cpm_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpm_by_country(_totals(spark, base_dir))


def country_dashboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_dashboard(_totals(spark, base_dir))


def platform_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_split(geo_rows(read_ads(spark, base_dir)))


def campaign_quadrants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_quadrants(geo_rows(read_ads(spark, base_dir)))


def weekly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_trend(geo_rows(read_ads(spark, base_dir)))


def breakdown_consistency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdown_consistency(read_ads(spark, base_dir))
