"""Catering venue jobs: cleaning, market shares, chains, seats and geography.

Input: ``venue`` (one row per record of the open-data feed; the same
record may be listed twice, and every listing counts) and
``district_area`` (district name → administrative area and its short
name, a fixed lookup with unique keys).

Every report is an aggregation.  Counts and means are partial aggregates
before the shuffle, so a chain that holds a third of all records costs one
row per map task; exact quartiles first collapse a group to its distinct
seat values.  Windows run only over already aggregated rows.  The
district map is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.functions.geo import edges_area, inside_edges, make_point, parse_coordinate, reproject_multipolygon, utm_projection
from samovar.functions.text import BRAND_RULES, canonicalize, clean_district, spelling_key
from samovar.operators import changes, stats
from samovar.operators.joins import bounded_broadcast
from samovar.session import cut_lineage, ship_package, work_dir
from samovar.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from samovar.sources.geojson import MULTIPOLYGON, read_geometry
from samovar.sources.tables import SCHEMAS, read_table

CHAIN, INDEPENDENT = "да", "нет"
# Venue types whose chains are ranked: cafe, fast food, restaurant.
CHAIN_TYPES = ("кафе", "быстрое питание", "ресторан")
# Areas written out as separate subsets and profiles.
CHOSEN_AREAS = (
    "Озёрный административный округ",
    "Лесной административный округ",
    "Речной административный округ",
    "Посёлковый административный округ",
    "Луговой административный округ",
)
TOP_K = 50
SEAT_BINS = 50
# UTM zone of the map layers (zone 46 north, central meridian 93° E).
MAP_UTM_ZONE = 46


def read_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "venue")


def read_district_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "district_area")


# --------------------------------------------------------------------------
# Cleaning and lookups


def clean(venue: DataFrame, rules=BRAND_RULES) -> DataFrame:
    """Cleaned records: merged brand names, clean district, a point column.

    The raw coordinates, the GeoJSON text and the operating company are
    dropped; every other column is unchanged and every row is kept.
    """
    return venue.select(
        "venue_id", "dataset_id",
        canonicalize(F.col("name"), rules).alias("name"),
        "type_object", "adm_area",
        clean_district(F.col("district")).alias("district"),
        "is_net_object", "seats_count",
        make_point(F.col("longitude_wgs84"), F.col("latitude_wgs84")).alias("point"),
    )


def assign_area(venue: DataFrame, district_map: DataFrame) -> DataFrame:
    """Every record with its cleaned district and the area the map gives it.

    The lookup is exact (case and ё sensitive); a miss or a null district
    gives a null area.  The map's keys are unique, so the row count is kept.
    """
    lookup = bounded_broadcast(
        district_map.select(F.col("district").alias("_district"), "area", "area_short")
    )
    cleaned = venue.withColumn("district", clean_district(F.col("district")))
    return cleaned.join(lookup, F.col("district") == F.col("_district"), "left").drop("_district")


def unmapped_districts(venue: DataFrame, district_map: DataFrame) -> DataFrame:
    """Cleaned district names the map lacks, with their record counts.

    A null district is reported once, as null, when any record has one.
    """
    keys = bounded_broadcast(district_map.select(F.col("district").alias("_district")))
    cleaned = venue.select(clean_district(F.col("district")).alias("district"))
    return (
        cleaned.join(keys, F.col("district") == F.col("_district"), "left_anti")
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("venues"))
    )


def brand_rewrites(venue: DataFrame, rules=BRAND_RULES) -> DataFrame:
    """Raw names the brand rules change, with the result and record count."""
    return (
        venue.where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("clean_name", canonicalize(F.col("raw_name"), rules))
        .where(F.col("clean_name") != F.col("raw_name"))
        .select("raw_name", "clean_name", "rows")
    )


def brand_variants(venue: DataFrame) -> DataFrame:
    """Raw names that differ from another only in spelling, with their row counts and the commonest spelling.

    Spellings are compared without case, accents and anything but letters
    and digits, "&" read as the word it stands for.  Ties go to the first
    name in code-point order.
    """
    names = venue.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = cut_lineage(names.withColumn("_key", spelling_key(F.col("raw_name"))).where(F.col("_key") != ""))
    best = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_names"), F.min(F.struct(-F.col("rows"), "raw_name")).alias("_best"))
    return keyed.join(best.where(F.col("_names") > 1), "_key").select("raw_name", "rows", F.col("_best.raw_name").alias("suggested"))


def profile_columns(venue: DataFrame) -> DataFrame:
    """Each column's type, non-null count and the table's row count, in one scan."""
    cols = venue.columns
    counts = venue.agg(*[F.count(F.col(c)).alias(c) for c in cols], F.count(F.lit(1)).alias("_rows"))
    types = {f.name: f.dataType.simpleString() for f in venue.schema.fields}
    stacked = counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).alias("non_null"))
                for c in cols
            ])
        ).alias("_c"),
        "_rows",
    )
    return stacked.select("_c.column_name", "_c.data_type", F.col("_c.non_null").cast("bigint").alias("non_null"),
                          F.col("_rows").cast("bigint").alias("rows"))


# --------------------------------------------------------------------------
# Shares and chains


def top_names(venue: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k raw names with the most distinct record ids, ranked 1..k."""
    ids = venue.where(F.col("name").isNotNull()).groupBy("name").agg(F.count_distinct("venue_id").alias("ids"))
    top = ids.orderBy(F.col("ids").desc(), F.col("name").asc()).limit(k)
    return top.select("name", "ids", F.row_number().over(Window.orderBy(F.col("ids").desc(), F.col("name").asc())).cast("int").alias("rank"))


def type_share(venue: DataFrame) -> DataFrame:
    """Records and percent (2 decimals, ties to even) per venue type."""
    counts = venue.groupBy("type_object").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("type_object", "n", stats.round_half_even(stats.share_of_total("n"), 2).alias("percent"))


def chain_share(venue: DataFrame) -> DataFrame:
    """Records and percent (1 decimal) per chain flag; null flags left out."""
    counts = venue.where(F.col("is_net_object").isNotNull()).groupBy("is_net_object").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("is_net_object", "n", stats.round_half_even(stats.share_of_total("n"), 1).alias("percent"))


def chain_rate_by_type(venue: DataFrame) -> DataFrame:
    """Per type: named records, chain records and the chain percentage.

    The denominator counts records with a name, the numerator every chain
    record; one aggregation computes both.
    """
    agg = venue.groupBy("type_object").agg(
        F.count("name").alias("all_count"),
        F.count_if(F.col("is_net_object") == CHAIN).alias("chain_count"),
    )
    pct = F.try_divide(F.col("chain_count").cast("double"), F.col("all_count").cast("double")) * 100.0
    return agg.select(
        "type_object", F.col("all_count").cast("bigint").alias("all_count"),
        F.col("chain_count").cast("bigint").alias("chain_count"),
        stats.round_half_even(pct, 2).alias("percent"),
    )


def top_chains(venue: DataFrame, types: Sequence[str] = CHAIN_TYPES, k: int = TOP_K, rules=BRAND_RULES) -> DataFrame:
    """The k largest (type, cleaned name) chains among ``types``, ranked overall."""
    named = venue.where(
        F.col("type_object").isin(*types) & (F.col("is_net_object") == CHAIN) & F.col("name").isNotNull()
    ).select("type_object", canonicalize(F.col("name"), rules).alias("name"))
    counts = named.groupBy("type_object", "name").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("type_object").asc(), F.col("name").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select("type_object", "name", "n", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def chain_size_vs_seats(venue: DataFrame, min_outlets: int = 2, rules=BRAND_RULES) -> DataFrame:
    """Outlets and mean seats per chain name with at least ``min_outlets``."""
    chains = venue.where((F.col("is_net_object") == CHAIN) & F.col("name").isNotNull())
    return (
        chains.groupBy(canonicalize(F.col("name"), rules).alias("name"))
        .agg(F.count(F.lit(1)).alias("outlets"), F.avg("seats_count").alias("mean_seats"))
        .where(F.col("outlets") >= min_outlets)
    )


# --------------------------------------------------------------------------
# Seats


def seat_histogram(venue: DataFrame, bins: int = SEAT_BINS) -> DataFrame:
    """Seat counts of all records in equal-width bins."""
    return stats.histogram(venue, "seats_count", bins)


def seats_by_type(venue: DataFrame) -> DataFrame:
    """Box statistics of seats per venue type."""
    return stats.box_stats(venue, ["type_object"], "seats_count")


def seats_by_type_chain(venue: DataFrame) -> DataFrame:
    """Box statistics of seats per venue type and chain flag."""
    return stats.box_stats(venue.where(F.col("is_net_object").isNotNull()), ["type_object", "is_net_object"], "seats_count")


def seats_box_approx(venue: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate seat quartiles per type, with memory bounded per group."""
    return stats.approx_quartiles(venue, ["type_object"], "seats_count", accuracy)


def mean_seats_pivot(venue: DataFrame) -> DataFrame:
    """Mean seats by type (rows) and chain flag (columns); empty cells are 0."""
    flagged = venue.where(F.col("is_net_object").isNotNull())
    pivot = flagged.groupBy("type_object").pivot("is_net_object", [CHAIN, INDEPENDENT]).agg(F.avg("seats_count"))
    return pivot.select(
        "type_object",
        F.coalesce(F.col(CHAIN), F.lit(0.0)).alias("mean_chain"),
        F.coalesce(F.col(INDEPENDENT), F.lit(0.0)).alias("mean_independent"),
    )


def mean_seats_spread(venue: DataFrame) -> DataFrame:
    """Box statistics over the per-type means of the pivot, zeros included."""
    pivot = mean_seats_pivot(venue)
    values = pivot.select(
        F.explode(
            F.array(
                F.struct(F.lit(CHAIN).alias("is_net_object"), F.col("mean_chain").alias("v")),
                F.struct(F.lit(INDEPENDENT).alias("is_net_object"), F.col("mean_independent").alias("v")),
            )
        ).alias("_c")
    ).select("_c.is_net_object", "_c.v")
    return stats.box_stats(values, ["is_net_object"], "v")


# --------------------------------------------------------------------------
# Areas


def area_share(venue: DataFrame, district_map: DataFrame) -> DataFrame:
    """Records and unrounded percent per stated administrative area."""
    counts = venue.where(F.col("adm_area").isNotNull()).groupBy("adm_area").agg(F.count(F.lit(1)).alias("n"))
    shorts = bounded_broadcast(
        district_map.groupBy(F.col("area").alias("_area")).agg(F.max("area_short").alias("short_name"))
    )
    return counts.join(shorts, F.col("adm_area") == F.col("_area"), "left").select(
        "adm_area", "short_name", "n", stats.share_of_total("n").alias("percent")
    )


def area_type_profile(venue: DataFrame, district_map: DataFrame) -> DataFrame:
    """Per mapped area and type: n, area total, and shares of type and area.

    City type totals include unmapped records; the area-less rows are
    dropped only after those totals are taken.
    """
    counts = (
        assign_area(venue.select("district", "type_object"), district_map)
        .groupBy("area", "type_object")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Both windows run over the (area, type) aggregate, a few hundred rows.
    with_totals = counts.select(
        "area", "type_object", "n",
        F.sum("n").over(Window.partitionBy("area")).alias("area_total"),
        F.sum("n").over(Window.partitionBy("type_object")).alias("_city_type_total"),
    )
    return with_totals.where(F.col("area").isNotNull()).select(
        "area", "type_object", F.col("n").cast("bigint").alias("n"), F.col("area_total").cast("bigint").alias("area_total"),
        (F.col("n") / F.col("_city_type_total") * 100.0).alias("pct_of_type"),
        (F.col("n") / F.col("area_total") * 100.0).alias("pct_of_area"),
    )


def area_subsets(venue: DataFrame, district_map: DataFrame, areas: Sequence[str] = CHOSEN_AREAS) -> DataFrame:
    """Records of the chosen areas (by the district map), with the area."""
    mapped = assign_area(venue, district_map).where(F.col("area").isin(*areas))
    return mapped.select("area", "venue_id", "dataset_id", "name", "type_object", "district", "seats_count")


def project_points(venue: DataFrame, district_map: DataFrame, zone: int = MAP_UTM_ZONE) -> DataFrame:
    """Venue coordinates in UTM metres with the mapped area."""
    mapped = assign_area(venue.select("venue_id", "dataset_id", "district", "longitude_wgs84", "latitude_wgs84"), district_map)
    lon = parse_coordinate(F.col("longitude_wgs84"))
    lat = parse_coordinate(F.col("latitude_wgs84"))
    east, north = utm_projection(F.col("_lon"), F.col("_lat"), zone)
    return mapped.withColumn("_lon", lon).withColumn("_lat", lat).select(
        "venue_id", "dataset_id", "area", east.alias("easting"), north.alias("northing")
    )


def map_frames(points: DataFrame) -> DataFrame:
    """Map frames of the projected points: citywide and one per area.

    Per layer: points, points with coordinates, extent (min/max easting and
    northing) and centroid.  The ``city`` layer covers every record; area
    layers cover records with a mapped area.
    """
    measures = [
        F.count(F.lit(1)).alias("points"),
        F.count("easting").alias("located"),
        F.min("easting").alias("min_easting"), F.max("easting").alias("max_easting"),
        F.min("northing").alias("min_northing"), F.max("northing").alias("max_northing"),
        F.avg("easting").alias("mean_easting"), F.avg("northing").alias("mean_northing"),
    ]
    framed = points.select(
        F.explode(F.array(
            F.struct(F.lit("city").alias("layer"), F.lit(None).cast("string").alias("area")),
            F.struct(F.lit("area").alias("layer"), F.col("area").alias("area")),
        )).alias("_l"),
        "easting", "northing",
    ).select("_l.layer", "_l.area", "easting", "northing")
    framed = framed.where((F.col("layer") == "city") | F.col("area").isNotNull())
    return framed.groupBy("layer", "area").agg(*measures)


def district_polygons(polygons: DataFrame, district_map: DataFrame, zone: int = MAP_UTM_ZONE) -> DataFrame:
    """Each district of the city map with its area and its polygons in UTM metres.

    ``polygons`` holds each district's geometry as GeoJSON text.  Districts
    the map of areas lacks have a null area, unreadable geometries null
    polygons; heights are dropped.
    """
    named = polygons.select(F.col("district").alias("raw_district"), "district", read_geometry(F.col("geometry")).alias("_geometry"))
    return assign_area(named, district_map).select(
        "raw_district", "district", "area", "area_short", reproject_multipolygon(F.col("_geometry"), zone).alias("polygons")
    )


def map_layers(points: DataFrame, districts: DataFrame) -> DataFrame:
    """What to draw on each map: the ``city`` layer with everything, and a layer per area.

    A venue is a ``point`` with easting and northing, a district a
    ``polygon`` with its polygons.  Features without a position are left
    out; those without a mapped area are in the city layer only.
    """
    venue = points.where(F.col("easting").isNotNull()).select(
        F.lit("point").alias("kind"), F.col("venue_id").alias("name"), "area", "easting", "northing", F.lit(None).cast(MULTIPOLYGON).alias("polygons")
    )
    district = districts.where(F.col("polygons").isNotNull()).select(
        F.lit("polygon").alias("kind"), F.col("district").alias("name"), "area",
        F.lit(None).cast("double").alias("easting"), F.lit(None).cast("double").alias("northing"), "polygons",
    )
    layers = F.array_compact(F.array(F.lit("city"), F.when(F.col("area").isNotNull(), F.lit("area"))))
    return venue.union(district).select(F.explode(layers).alias("layer"), "*")


DENSITY_GRID = 64  # cells along each side of the city map


def district_density(venue: DataFrame, polygons: DataFrame) -> DataFrame:
    """Distinct venues inside each district's polygons, its area, and venues per square kilometre.

    Where a venue lies counts, not the district it states; venues without
    readable coordinates count nowhere.  A grid over the map limits which
    polygons a venue is tested against.  Districts without a readable
    geometry have nulls.
    """
    shapes = cut_lineage(polygons.select(
        F.col("district").alias("raw_district"), F.xxhash64("district", "geometry").alias("shape"), read_geometry(F.col("geometry")).alias("geometry")
    ))
    edge = lambda ring: F.transform(F.sequence(F.lit(1), F.size(ring) - 1), lambda i: F.struct(
        ring[i - 1][0].alias("x1"), ring[i - 1][1].alias("y1"), ring[i][0].alias("x2"), ring[i][1].alias("y2")))
    rings = lambda polygon: F.transform(F.filter(polygon, lambda ring: F.size(ring) > 1), edge)
    parts = shapes.where(F.col("geometry").isNotNull()).dropDuplicates(["shape"]).select("shape", F.posexplode("geometry").alias("part", "polygon"))
    parts = parts.select("shape", "part", rings(F.col("polygon")).alias("rings")).where(F.size("rings") > 0)
    corners = F.flatten(F.col("rings"))
    low = lambda axis: F.array_min(F.transform(corners, lambda e: F.least(e[f"{axis}1"], e[f"{axis}2"])))
    high = lambda axis: F.array_max(F.transform(corners, lambda e: F.greatest(e[f"{axis}1"], e[f"{axis}2"])))
    parts = cut_lineage(parts.select("*", low("x").alias("x1"), high("x").alias("x2"), low("y").alias("y1"), high("y").alias("y2")))
    frame = parts.agg(F.min("x1"), F.max("x2"), F.min("y1"), F.max("y2")).first()
    left, right, bottom, top = frame if frame[0] is not None else (0.0, 1.0, 0.0, 1.0)
    column = lambda x: F.floor((x - left) / ((right - left) or 1.0) * DENSITY_GRID)
    row = lambda y: F.floor((y - bottom) / ((top - bottom) or 1.0) * DENSITY_GRID)
    cells = parts.select("shape", "part", F.explode(F.sequence(column(F.col("x1")), column(F.col("x2")))).alias("column"), "y1", "y2")
    cells = cells.select("shape", "part", "column", F.explode(F.sequence(row(F.col("y1")), row(F.col("y2")))).alias("row"))
    points = venue.select("venue_id", parse_coordinate(F.col("longitude_wgs84")).alias("x"), parse_coordinate(F.col("latitude_wgs84")).alias("y"))
    points = points.where(F.col("x").between(left, right) & F.col("y").between(bottom, top)).withColumn("column", column(F.col("x"))).withColumn("row", row(F.col("y")))
    outlines = parts.select("shape", "part", corners.alias("edges"))
    inside = points.join(bounded_broadcast(cells), ["column", "row"]).join(bounded_broadcast(outlines), ["shape", "part"]).where(inside_edges(F.col("x"), F.col("y"), F.col("edges")))
    counts = inside.select("shape", "venue_id").distinct().groupBy("shape").agg(F.count(F.lit(1)).alias("found"))
    # A polygon's first ring is its outline, the others are holes.
    sizes = F.transform(F.col("rings"), lambda ring, i: F.when(i == 0, edges_area(ring)).otherwise(-edges_area(ring)))
    areas = parts.groupBy("shape").agg((F.sum(F.aggregate(sizes, F.lit(0.0), lambda a, b: a + b)) / 1e6).alias("area_km2"))
    venues = F.when(F.col("geometry").isNotNull(), F.coalesce("found", F.lit(0)))
    return shapes.join(areas, "shape", "left").join(counts, "shape", "left").select(
        "raw_district", venues.alias("venues"), "area_km2", F.try_divide(venues.cast("double"), F.col("area_km2")).alias("per_km2")
    )


# --------------------------------------------------------------------------
# Register


def build_register(venue: DataFrame, district_map: DataFrame, zone: int = MAP_UTM_ZONE) -> DataFrame:
    """One clean row per venue with its area (null if unmapped), position and number of listings.

    Of a venue's records the one of the lowest dataset counts.
    ``stated_district`` is the district as that record states it.
    """
    fields = ["name", "type_object", "district", "is_net_object", "seats_count", "longitude_wgs84", "latitude_wgs84"]
    # Copies within a dataset go first, so listings are counted without gathering them.
    listed = venue.groupBy("venue_id", "dataset_id").agg(F.min(F.struct(*fields)).alias("_record"))
    one = listed.groupBy("venue_id").agg(F.min(F.struct("dataset_id", "_record")).alias("_first"), F.count("dataset_id").alias("listings"))
    flat = one.select("venue_id", "_first._record.*", "listings").withColumn("stated_district", F.col("district"))
    placed = assign_area(flat, district_map).withColumn("_lon", parse_coordinate(F.col("longitude_wgs84"))).withColumn("_lat", parse_coordinate(F.col("latitude_wgs84")))
    east, north = utm_projection(F.col("_lon"), F.col("_lat"), zone)
    return placed.select(
        "venue_id", canonicalize(F.col("name")).alias("name"), "type_object", "area", "district", "is_net_object", "seats_count",
        east.alias("easting"), north.alias("northing"), "listings", "stated_district",
    )


# --------------------------------------------------------------------------
# Snapshots and files


def csv_snapshot(venue: DataFrame, path: str) -> DataFrame:
    """Write the records as one comma-separated folder with a header; read it back.

    Quotes and escapes are doubled double quotes, white space is kept, and
    an empty unquoted field is a null (an empty string is written quoted).
    Records may span lines, so the file is read back in multi-line mode.
    """
    venue.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return venue.sparkSession.read.schema(SCHEMAS["venue"]).options(**CSV_READ_OPTIONS).csv(path)


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables


def clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(read_venues(spark, base_dir))


def top_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_names(read_venues(spark, base_dir))


def type_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_share(read_venues(spark, base_dir))


def chain_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_share(read_venues(spark, base_dir))


def chain_rate_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_rate_by_type(read_venues(spark, base_dir))


def top_chains_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_chains(read_venues(spark, base_dir))


def seat_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seat_histogram(read_venues(spark, base_dir))


def seats_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seats_by_type(read_venues(spark, base_dir))


def seats_by_type_chain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seats_by_type_chain(read_venues(spark, base_dir))


def seats_box_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seats_box_approx(read_venues(spark, base_dir))


def mean_seats_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_seats_pivot(read_venues(spark, base_dir))


def mean_seats_spread_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_seats_spread(read_venues(spark, base_dir))


def chain_size_vs_seats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_size_vs_seats(read_venues(spark, base_dir))


def area_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_share(read_venues(spark, base_dir), read_district_map(spark, base_dir))


def assign_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mapped = assign_area(read_venues(spark, base_dir), read_district_map(spark, base_dir))
    return mapped.select("venue_id", "dataset_id", "district", "area", "area_short")


def unmapped_districts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmapped_districts(read_venues(spark, base_dir), read_district_map(spark, base_dir))


def brand_rewrites_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_rewrites(read_venues(spark, base_dir))


def profile_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(read_venues(spark, base_dir))


def area_type_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile per area and type; the chosen areas are also written out per area."""
    profile = area_type_profile(read_venues(spark, base_dir), read_district_map(spark, base_dir))
    out = work_dir(spark, "venue_area_type_profile")
    changes.write_table(profile, f"{out}/profile")
    written = spark.read.parquet(f"{out}/profile")
    changes.write_partitioned(written.where(F.col("area").isin(*CHOSEN_AREAS)), f"{out}/by_area", ["area"])
    return written


def area_subsets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subsets of the chosen areas, written as one partition per area."""
    out = work_dir(spark, "venue_area_subsets")
    subsets = area_subsets(read_venues(spark, base_dir), read_district_map(spark, base_dir))
    return changes.write_partitioned(subsets, out, ["area"]).select("area", "venue_id", "dataset_id", "name", "type_object", "district", "seats_count")


def project_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected points, written partitioned by area (null area in its own partition)."""
    out = work_dir(spark, "venue_project_points")
    points = project_points(read_venues(spark, base_dir), read_district_map(spark, base_dir))
    return changes.write_partitioned(points, out, ["area"]).select("venue_id", "dataset_id", "area", "easting", "northing")


def map_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, extent and centre of the projected venue points, citywide and per area."""
    return map_frames(project_points(read_venues(spark, base_dir), read_district_map(spark, base_dir)))


def district_layer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """District polygons in UTM metres, each with its mapped area."""
    return district_polygons(read_table(spark, base_dir, "district_polygon"), read_district_map(spark, base_dir))


def map_layers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected venue points and district polygons, citywide and per area."""
    points = project_points(read_venues(spark, base_dir), read_district_map(spark, base_dir))
    return map_layers(points, district_layer_job(spark, base_dir))


def district_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues per square kilometre of every district on the map."""
    return district_density(read_venues(spark, base_dir), read_table(spark, base_dir, "district_polygon"))


def brand_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that are probably one brand written differently."""
    ship_package(spark)
    return brand_variants(read_venues(spark, base_dir))


def build_register_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The venue register, stored by area; venues without an area are set aside with the district they state."""
    out = work_dir(spark, "venue_register")
    changes.write_table(build_register(read_venues(spark, base_dir), read_district_map(spark, base_dir)), f"{out}/all")
    every = spark.read.parquet(f"{out}/all")
    changes.write_table(every.where(F.col("area").isNull()).select("venue_id", "stated_district"), f"{out}/without_area")
    return changes.write_partitioned(every.where(F.col("area").isNotNull()).drop("stated_district"), f"{out}/register", ["area"])


def csv_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round trip of the venue records through a CSV folder."""
    return csv_snapshot(read_venues(spark, base_dir), f"{work_dir(spark, 'venue_csv_snapshot')}/venue_csv")
