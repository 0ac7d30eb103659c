"""Explicit schemas of the raw tables and a reader that applies them.

Reading with a declared schema (rather than trusting whatever the files
say) keeps types stable across loads and lets Parquet prune columns and
push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Fleet database.
    "taxi_car_class": _schema(("id", _L), ("class_type", _S)),
    "taxi_car_type": _schema(("id", _L), ("brand_id", _L), ("brand_name", _S), ("class_id", _L)),
    "taxi_tariff": _schema(
        ("id", _L), ("name_tariff", _S), ("price", T.DecimalType(9, 2)), ("time_of_day", _S), ("area", _S)
    ),
    "taxi_driver": _schema(
        ("id", _L), ("inn", _S), ("name", _S), ("surname", _S), ("patronymic", _S),
        ("date_of_birth", _D), ("series", _S), ("passport_number", _S),
    ),
    "taxi_car": _schema(
        ("id", _L), ("state_number", _S), ("color", _S), ("date_of_prediction", _D), ("brand_class", _L)
    ),
    "taxi_assignment": _schema(("id", _L), ("auto_id", _L), ("driver_id", _L)),
    "taxi_order": _schema(
        ("id", _L), ("driver_car_id", _L), ("date_order", _D), ("address_innings", _S),
        ("address_delivery", _S), ("count_passenger", _I), ("tariff_id", _L),
        ("estimated_route_length", T.DecimalType(5, 2)), ("time_order", _S),
    ),
    "taxi_payment": _schema(
        ("id", _L), ("order_id", _L), ("actual_route_length", T.DecimalType(5, 1)), ("cost", T.DecimalType(9, 2))
    ),
    # Catering venues.
    "venue": _schema(
        ("venue_id", _S), ("dataset_id", _L), ("name", _S), ("type_object", _S), ("adm_area", _S),
        ("district", _S), ("is_net_object", _S), ("operating_company", _S), ("longitude_wgs84", _S),
        ("latitude_wgs84", _S), ("seats_count", _I), ("geo_data", _S),
    ),
    "district_area": _schema(("district", _S), ("area", _S), ("area_short", _S)),
    "district_polygon": _schema(("district", _S), ("geometry", _S)),
    # Saved responses of the open-data portal.
    "portal_catalog": _schema(("entry_id", _L), ("category_id", _L), ("category_name", _S), ("dataset_id", _L)),
    "portal_page": _schema(("page_id", _L), ("dataset_id", _L), ("saved_on", _D), ("skip", _L), ("body", _S)),
    # Receipt e-mails, as a binary-file listing gives them.
    "receipt_mail": _schema(
        ("path", _S), ("modification_time", T.TimestampType()), ("length", _L), ("content", T.BinaryType())
    ),
    # Daily advertising results.
    "ad_daily": _schema(
        ("date", _D), ("campaign_id", _L), ("ad_set_id", _L), ("ad_id", _L), ("cpm", T.DoubleType()),
        ("ctr", T.DoubleType()), ("spend", T.DecimalType(18, 2)), ("clicks", _L), ("impressions", _L),
        ("breakdown_set", _S), ("breakdowns_old", _S), ("platform", _S), ("country_code", _S),
    ),
}

FLEET_TABLES = (
    "taxi_car_class", "taxi_car_type", "taxi_tariff", "taxi_driver",
    "taxi_car", "taxi_assignment", "taxi_order", "taxi_payment",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names=FLEET_TABLES) -> dict[str, DataFrame]:
    """Read several tables of one folder into a name → DataFrame mapping."""
    return {name: read_table(spark, base_dir, name) for name in names}


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None, defaults: dict[str, str] | None = None) -> None:
    """Create a Parquet table in the catalog if it does not exist yet.

    ``defaults`` maps columns to SQL expressions, which fill them in rows
    inserted without them.
    """
    default = lambda column: f" DEFAULT {defaults[column]}" if defaults and column in defaults else ""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{default(f.name)}" for f in schema.fields)
    place = " LOCATION {path}" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{place}", **({"path": path} if path else {}))


def add_table_column(spark: SparkSession, name: str, column: str, kind: str, default: str | None = None) -> None:
    """Add a column to a catalog table without rewriting its data: rows already there read as null, or ``default``."""
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (`{column}` {kind}{f' DEFAULT {default}' if default else ''})")


def insert_rows(name: str, rows: DataFrame) -> None:
    """Append ``rows`` to a catalog table by column name; columns that they lack take their default, or null."""
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {name} ({columns}) SELECT * FROM {{rows}}", rows=rows)
