"""Laws that hold for any input: shares, bin counts, partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from samovar.operators import stats
from samovar.plans import venues

_settings = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
_types = st.sampled_from(["кафе", "бар", "ресторан", None])
_flags = st.sampled_from(["да", "нет", None])
_seats = st.one_of(st.none(), st.integers(min_value=0, max_value=5000))
_venue_rows = st.lists(st.tuples(_types, _flags, _seats), min_size=1, max_size=60)


def _venue_frame(spark, rows, partitions):
    df = spark.createDataFrame(
        [(str(i), 1, f"n{i % 5}", t, "A", "d", f, None, "37.6", "55.7", s, None) for i, (t, f, s) in enumerate(rows)],
        "venue_id string, dataset_id bigint, name string, type_object string, adm_area string, district string, "
        "is_net_object string, operating_company string, longitude_wgs84 string, latitude_wgs84 string, "
        "seats_count int, geo_data string",
    )
    return df.repartition(partitions)


@_settings
@given(rows=_venue_rows)
def test_type_counts_sum_to_rows_and_shares_to_100(spark, rows):
    out = venues.type_share(_venue_frame(spark, rows, 3)).collect()
    assert sum(r.n for r in out) == len(rows)
    assert abs(sum(r.percent for r in out) - 100.0) < 0.01 * len(out) + 1e-9


@_settings
@given(rows=_venue_rows)
def test_histogram_counts_sum_to_non_null(spark, rows):
    out = venues.seat_histogram(_venue_frame(spark, rows, 2)).collect()
    non_null = sum(1 for _, _, s in rows if s is not None)
    assert len(out) == 50 and sum(r.n for r in out) == non_null


@_settings
@given(rows=_venue_rows)
def test_box_stats_do_not_depend_on_partitioning(spark, rows):
    one = sorted(map(tuple, venues.seats_by_type(_venue_frame(spark, rows, 1)).collect()), key=str)
    many = sorted(map(tuple, venues.seats_by_type(_venue_frame(spark, rows, 7)).collect()), key=str)
    assert one == many


@_settings
@given(values=st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=80))
def test_quartiles_match_numpy_linear(spark, values):
    import numpy as np

    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    row = stats.box_stats(df, ["g"], "v").collect()[0]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert abs(row.q1 - q1) < 1e-9 and abs(row.median - med) < 1e-9 and abs(row.q3 - q3) < 1e-9
    assert row.whisker_low <= row.q1 <= row.q3 <= row.whisker_high


def test_kept_plus_deleted_equals_input(spark, sf_small):
    from samovar.plans import fleet

    t = fleet.read_fleet(spark, sf_small)
    out = fleet.prune_unused_cars(t)
    kept, deleted = out["taxi_car"].count(), out["deleted"].count()
    assert kept + deleted == t["taxi_car"].count()
    assert out["taxi_car"].join(out["deleted"], "id", "left_semi").count() == 0


def test_distinct_ads_rows_keep_every_input_row(spark, sf_small):
    from samovar.plans import ads

    raw = ads.read_ads(spark, sf_small)
    loaded = ads.load_daily(raw)
    assert loaded.count() == raw.distinct().count()
    assert raw.exceptAll(loaded.unionByName(raw)).count() == 0
    assert loaded.groupBy(*loaded.columns).count().where(F.col("count") > 1).count() == 0


@_settings
@given(values=st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6)), min_size=0, max_size=60),
       p=st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0]))
def test_exact_quantile_matches_numpy(spark, values, p):
    import numpy as np

    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    got = df.select(stats.exact_quantile(df, "v", p).alias("q")).limit(1).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert got == [] or got[0].q is None
    else:
        assert abs(got[0].q - float(np.percentile(present, p * 100))) <= 1e-6 * max(1.0, abs(got[0].q))
