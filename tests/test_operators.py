"""Operators and functions on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from samovar.operators import changes, quality, stats
from samovar.operators.joins import possible_matches
from samovar.plans import fleet


def test_box_stats_example(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 20, 30, 40, 500, None]], "v int").withColumn("g", F.lit("a"))
    row = stats.box_stats(df, ["g"], "v").collect()[0]
    assert (row.q1, row.median, row.q3) == (12.5, 25.0, 37.5)
    assert (row.whisker_low, row.whisker_high, row.outliers, row.n) == (0.0, 40.0, 1, 6)


def test_box_stats_of_large_groups_equal_those_of_small(spark):
    # One group of many distinct values beside small ones, one of them null.
    hot = F.when(F.col("id") % 4 < 3, F.lit("hot")).when(F.col("id") % 16 == 3, F.lit("rare"))
    rows = spark.range(40_000).select(hot.alias("g"), (F.xxhash64("id") % 9973).cast("double").alias("v")).repartition(7)
    few = rows.limit(0).union(spark.createDataFrame([("one", 5.0), ("two", 1.0), ("two", 4.0), ("none", None)], "g string, v double"))
    for df in (rows, few):
        want = sorted(stats.box_stats(df, ["g"], "v").collect(), key=str)
        got = sorted(stats.box_stats(df, ["g"], "v", max_rows=0).collect(), key=str)
        assert [r.g for r in got] == [r.g for r in want]
        assert all(tuple(a)[1:] == pytest.approx(tuple(b)[1:]) for a, b in zip(got, want))


def test_box_stats_repeats_and_null_group(spark):
    rows = [("a", 5)] * 1000 + [("a", 7), (None, 1), (None, 3), ("b", None)]
    out = {r.g: r for r in stats.box_stats(spark.createDataFrame(rows, "g string, v int"), ["g"], "v").collect()}
    assert set(out) == {"a", None}
    assert out["a"].n == 1001 and out["a"].median == 5.0 and out["a"].outliers == 1
    assert out[None].median == 2.0


def test_histogram_example(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 20, 30, 40, 500, None]], "v int")
    bins = {r.bin: r.n for r in stats.histogram(df, "v").collect()}
    assert len(bins) == 50 and sum(bins.values()) == 6
    assert sorted(b for b, n in bins.items() if n) == [0, 1, 2, 3, 4, 49]


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(7,), (7,)], "v int")
    rows = sorted(stats.histogram(df, "v").collect())
    assert rows[0].lower == 6.5 and rows[-1].upper == pytest.approx(7.5)
    assert sum(r.n for r in rows) == 2


def test_round_half_even_on_the_double(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(stats.round_half_even(F.col("x"), 2)).collect()]
    assert got == [1.01, 0.12, 2.5]


def test_approx_quartiles_rank_within_one_percent(spark):
    values = list(range(1, 10001)) + [5000] * 3000
    df = spark.createDataFrame([("t", v) for v in values], "g string, v int")
    row = stats.approx_quartiles(df, ["g"], "v").collect()[0]
    ordered = sorted(values)
    n = len(ordered)
    for p, got in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        exact = -(-int(p * n * 1000) // 1000)
        assert min(abs(r - exact) for r in ranks) <= 0.01 * n
    assert row.n == n


def test_plate_and_inn_patterns(spark):
    # Made-up plates and tax ids for the test.
    plates = [("А123ВС77", False), ("а123вс777", False), ("A123BC77", True), ("А123ВС77\n", True), ("А123 ВС77", True), (None, False)]
    df = spark.createDataFrame(plates, "p string, bad boolean")
    got = [r[0] for r in df.select(F.coalesce(quality.pattern("p", fleet.PLATE_PATTERN), F.lit(False))).collect()]
    assert got == [b for _, b in plates]
    inns = spark.createDataFrame([("123456789012",), ("1234567890",), ("12345678901x",)], "i string")
    assert [r[0] for r in inns.select(quality.pattern("i", fleet.INN_PATTERN)).collect()] == [False, True, True]


def test_age_rule_bounds(spark):
    births = [dt.date(2007, 1, 1), dt.date(2007, 1, 2), dt.date(1955, 1, 1), dt.date(1954, 12, 31)]
    drivers = spark.createDataFrame(
        [(i, f"12345678901{i}", "A", "B", None, b, None, None) for i, b in enumerate(births)],
        "id long, inn string, name string, surname string, patronymic string, "
        "date_of_birth date, series string, passport_number string",
    )
    t = {name: spark.createDataFrame([], s) for name, s in {
        "taxi_car_class": "id long, class_type string", "taxi_car_type": "id long, brand_id long, brand_name string, class_id long",
        "taxi_tariff": "id long, name_tariff string, price decimal(9,2), time_of_day string, area string",
        "taxi_car": "id long, state_number string, color string, date_of_prediction date, brand_class long",
        "taxi_assignment": "id long, auto_id long, driver_id long",
        "taxi_order": "id long, driver_car_id long, date_order date, address_innings string, address_delivery string, "
                      "count_passenger int, tariff_id long, estimated_route_length decimal(5,2), time_order string",
        "taxi_payment": "id long, order_id long, actual_route_length decimal(5,1), cost decimal(9,2)",
    }.items()}
    t["taxi_driver"] = drivers
    bad = sorted((r.row_id, r.rule) for r in fleet.load_validate(t).collect())
    assert bad == [(1, "age"), (3, "age")]


def test_unique_ignores_null_keys(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", "x"), (4, "b", "x"), (5, None, None)], "id long, s string, p string")
    assert sorted(r.row_id for r in quality.unique_violations(df, "t", ["s", "p"]).collect()) == [3, 4]


def test_assign_ids_consecutive(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 3).alias("v"))
    ids = sorted(r.id for r in changes.assign_ids(df, 101).collect())
    assert ids == list(range(101, 1101))


def test_min_distance_rule_boundary(spark):
    orders = spark.createDataFrame(
        [(1, Decimal("2.00")), (2, Decimal("2.01")), (3, None), (4, Decimal("-1.00"))], "id long, estimated_route_length decimal(5,2)"
    )
    accepted, bad = fleet.min_distance_violations(orders)
    assert not accepted and sorted(r.id for r in bad.collect()) == [1, 4]


def test_priced_cost_rounds_half_up(spark):
    pay = spark.createDataFrame([(1, 10, Decimal("0.5"))], "id long, order_id long, actual_route_length decimal(5,1)")
    order = spark.createDataFrame([(10, 1)], "id long, tariff_id long")
    tariff = spark.createDataFrame([(1, Decimal("150.01"))], "id long, price decimal(9,2)")
    row = fleet.priced_payments(pay, order, tariff).collect()[0]
    assert row.cost == Decimal("75.01") and row.reason is None


def test_cascade_delete_follows_cascade_and_refuses_no_action(spark):
    from samovar.operators.changes import DeleteRefused, ForeignKey, cascade_delete

    t = {
        "type": spark.createDataFrame([(1,), (2,)], "id long"),
        "car": spark.createDataFrame([(10, 1), (11, 2), (12, None)], "id long, type_id long"),
        "trip": spark.createDataFrame([(100, 11)], "id long, car_id long"),
    }
    keys = [ForeignKey("car", "type_id", "type", "cascade"), ForeignKey("trip", "car_id", "car")]
    out = cascade_delete(t, "type", spark.createDataFrame([(1,)], "id long"), keys)
    assert sorted(r.id for r in out["car"].collect()) == [11, 12]
    with pytest.raises(DeleteRefused):
        cascade_delete(t, "type", spark.createDataFrame([(2,)], "id long"), keys)


def test_empty_inputs(spark):
    from samovar.plans import ads

    empty = spark.createDataFrame([], "g string, v int")
    bins = stats.histogram(empty, "v").collect()
    assert len(bins) == 50 and all(r.n == 0 for r in bins)
    assert stats.box_stats(empty, ["g"], "v").collect() == []
    no_ads = spark.createDataFrame(
        [], "date date, campaign_id long, ad_set_id long, ad_id long, cpm double, ctr double, spend decimal(18,2), "
        "clicks long, impressions long, breakdown_set string, breakdowns_old string, platform string, country_code string",
    )
    rows = ads.geo_rows(no_ads)
    assert ads.campaign_quadrants(rows).collect() == []
    assert ads.weekly_trend(rows).collect() == []
    assert ads.cpm_by_country(ads.country_totals(rows)).collect() == []


def test_prediction_cost_empty_or_filled(spark):
    order = spark.createDataFrame(
        [(1, 1, Decimal("10.50")), (2, None, Decimal("3.00")), (3, 9, Decimal("1.00"))],
        "id long, tariff_id long, estimated_route_length decimal(5,2)",
    )
    tariff = spark.createDataFrame([(1, Decimal("150.01"))], "id long, price decimal(9,2)")
    assert [r.prediction_cost for r in fleet.add_prediction_cost(order).collect()] == [None] * 3
    filled = {r.id: r.prediction_cost for r in fleet.add_prediction_cost(order, tariff).collect()}
    assert filled == {1: Decimal("1575.11"), 2: None, 3: None}


def test_create_table_keeps_an_existing_one(spark, scratch_dir):
    from samovar.sources.tables import SCHEMAS, create_table

    for _ in range(2):
        create_table(spark, "tariff_copy", SCHEMAS["taxi_tariff"], f"{scratch_dir}/tariff")
    assert spark.table("tariff_copy").columns == SCHEMAS["taxi_tariff"].names
    assert spark.table("tariff_copy").isEmpty()


def test_possible_matches_keep_every_match(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 != 7, F.col("id") - 500).alias("id"), F.lit("wide").alias("_map"))
    rows = rows.union(rows.where("id < 0"))  # repeated ids stay repeated
    keys = spark.range(-600, 3000, 3).select("id", F.lit(1).alias("toxic"))
    keys = keys.union(keys).union(spark.createDataFrame([(None, 1)], "id long, toxic int"))
    kept = possible_matches(rows, keys, "id")
    assert kept.columns == rows.columns
    matched = lambda some: some.join(keys.select("id").distinct(), "id").groupBy("id", "_map").count()
    assert sorted(matched(kept).collect()) == sorted(matched(rows).collect())
    assert kept.where("id IS NOT NULL").count() < matched(rows).agg(F.sum("count")).first()[0] + 50
    assert possible_matches(rows, keys.limit(0), "id").count() == 0
    assert possible_matches(rows, keys.select(F.col("id").cast("string")), "id").count() == rows.count()
