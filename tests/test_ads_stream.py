"""Daily campaign totals do not depend on how the exports arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from samovar.plans import query_sql
from samovar.sources.tables import read_table
from samovar.streaming import ads
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_of_exports_in_waves(spark, data_root, scratch_dir, folder):
    base = os.path.join(data_root, folder)
    rows = read_table(spark, base, "ad_daily")
    where = [f"{scratch_dir}/{name}" for name in ("exports", "tables", "checkpoint")]
    for wave in range(2):
        part = rows.where(F.hash("ad_id") % 2 == 0) if wave == 0 else rows  # the second wave repeats the first
        part.write.mode("append").parquet(where[0])
        ads.follow_exports(spark, *where)
    sql = query_sql("ads_campaign_daily_stream")
    assert_matches_sql(ads.campaign_totals(spark, where[1]), base, sql)
    ads.follow_exports(spark, *where)
    assert_matches_sql(ads.campaign_totals(spark, where[1]), base, sql)
    with pytest.raises(ValueError, match="earlier batches"):
        ads.follow_exports(spark, *where[:2], f"{scratch_dir}/another")
    assert_matches_sql(ads.campaign_totals(spark, where[1]), base, sql)


def test_totals_of_a_table(spark, sf_small):
    assert_matches_sql(ads.campaign_daily_job(spark, sf_small), sf_small, query_sql("ads_campaign_daily_stream"))
