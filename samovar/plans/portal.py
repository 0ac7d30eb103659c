"""Saved downloads of the open-data portal: the venue table with every field sent, and what changed between downloads.

A response is a JSON list of records whose ``Cells`` object holds the fields.
Fields differ between datasets and appear over time, so bodies are read as
VARIANT and the table's columns are taken from the fields found, with their
types, instead of a fixed schema.  Requests that failed were sent again; a
body that is no JSON list is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.operators import changes
from samovar.operators.joins import bounded_broadcast
from samovar.session import cut_lineage, work_dir
from samovar.sources.catalog import VENUE_FIELDS
from samovar.sources.tables import read_table

CATERING = "Общественное питание"
KNOWN_FIELDS = {field: name for field, name in VENUE_FIELDS if field not in ("ID", "geoData")}
COMPARED_FIELDS = ("AdmArea", "District", "IsNetObject", "Name", "OperatingCompany", "SeatsCount", "TypeObject")
# Types that a found field keeps as its column's type; all others (objects, lists, mixed kinds) are kept as JSON text.
PLAIN_TYPES = ("STRING", "BIGINT", "DOUBLE", "BOOLEAN")
# A portal has some dozens of fields.  If there are more than this, names are probably data, and no columns are made of them.
MAX_FIELDS = 2000


def category_datasets(catalog: DataFrame, category: str) -> DataFrame:
    """Distinct dataset ids that the first category named exactly ``category`` lists."""
    named = catalog.where(F.col("category_name") == category)
    first = named.agg(F.min("category_id").alias("_first"))  # one row
    return named.join(F.broadcast(first), F.col("category_id") == F.col("_first")).where(F.col("dataset_id").isNotNull()).select("dataset_id").distinct()


def latest_downloads(pages: DataFrame, count: int) -> DataFrame:
    """Pages of each dataset's last ``count`` days of download, with ``age``: 1 for the last, 2 for the one before."""
    days = pages.select("dataset_id", "saved_on").distinct()
    age = F.row_number().over(Window.partitionBy("dataset_id").orderBy(F.desc("saved_on")))
    days = days.withColumn("age", age).where(F.col("age") <= count)
    return pages.join(days, ["dataset_id", "saved_on"])


def with_records(pages: DataFrame) -> DataFrame:
    """``pages`` with ``records``, the list in their body; null if the body is no JSON list."""
    return pages.withColumn("records", F.expr("try_variant_get(try_parse_json(body), '$', 'array<variant>')")).drop("body")


def missing_pages(pages: DataFrame) -> DataFrame:
    """(dataset_id, saved_on, skip) of pages for which no response could be read."""
    return pages.groupBy("dataset_id", "saved_on", "skip").agg(F.max(F.col("records").isNotNull()).alias("_read")).where(~F.col("_read")).drop("_read")


def cells_of(pages: DataFrame) -> DataFrame:
    """One row per record: its page's columns, ``at`` (place in the list), ``venue_id`` and ``cells``."""
    others = [c for c in pages.columns if c != "records"]
    return pages.select(*others, F.posexplode("records").alias("at", "record")).select(
        *others, "at", F.expr("try_variant_get(record, '$.Cells.ID', 'string')").alias("venue_id"),
        F.expr("try_variant_get(record, '$.Cells', 'map<string, variant>')").alias("cells"),
    )


def field_text(name: str, cells: str = "cells") -> Column:
    """A field's value as text; null if absent."""
    return F.expr(f"cast(try_element_at({cells}, '{name}') as string)")


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*\z"), F.trim(text).try_cast("decimal(20,0)").try_cast("int"))


def further_fields() -> Column:
    """Names of all filled fields that have no column of their own, in code point order."""
    known = ", ".join(f"'{name}'" for name in ["ID", *KNOWN_FIELDS])
    return F.expr(f"array_sort(filter(map_keys(cells), k -> k not in ({known}) and not is_variant_null(cells[k])))")


def found_fields(venues: DataFrame) -> DataFrame:
    """Per further field its ``name``, ``type`` as seen in all records, and the number of ``venues`` that fill it."""
    filled = venues.select(F.explode("other_fields").alias("name"), "cells")
    return filled.groupBy("name").agg(F.expr("schema_of_variant_agg(cells[name])").alias("type"), F.count("*").alias("venues"))


def column_names(fields: list[str], taken: list[str]) -> dict[str, str]:
    """A column for each field, named like it; where names differ only in case, later ones get a number."""
    used, out = {name.lower() for name in taken}, {}
    for field in sorted(fields):
        name, number = field, 2
        while name.lower() in used:
            name, number = f"{field}_{number}", number + 1
        used.add(name.lower())
        out[field] = name
    return out


def field_columns(fields: list, taken: list[str]) -> list[Column]:
    """Column expressions for found fields (rows of ``found_fields``), typed where all values have one plain type."""
    names = column_names([f.name for f in fields], taken)
    plain = lambda kind: kind if kind in PLAIN_TYPES or kind.startswith("DECIMAL") else "STRING"
    value = lambda f: F.try_element_at("cells", F.lit(f.name))
    return [F.try_variant_get(value(f), "$", plain(f.type)).alias(names[f.name]) for f in sorted(fields, key=lambda f: f.name)]


def load_venues(spark: SparkSession, catalog: DataFrame, pages: DataFrame, out: str, category: str = CATERING) -> DataFrame:
    """Write the latest download of a category's datasets as one venue table under ``out``.

    * ``venue``       one row per dataset and venue with all fields found; of
      repeated records the last sent counts,
    * ``fields``      the further fields, with type and number of venues,
    * ``unreadable``  responses that are no list of records,
    * ``without_id``  records that name no venue,
    * ``missing``     pages without any readable response.

    Returns the venue table's fixed columns and the names of the further
    fields that each venue fills.
    """
    datasets = bounded_broadcast(category_datasets(catalog, category))
    current = with_records(latest_downloads(pages.join(datasets, "dataset_id", "left_semi"), 1).drop("age"))
    records = cut_lineage(cells_of(current))
    last = records.where(F.col("venue_id").isNotNull()).groupBy("dataset_id", "venue_id").agg(F.max_by("cells", F.struct("page_id", "at")).alias("cells"))
    fixed = [(whole_number(field_text(f)) if f == "SeatsCount" else field_text(f)).alias(name) for f, name in KNOWN_FIELDS.items()]
    venues = cut_lineage(last.select("dataset_id", "venue_id", *fixed, further_fields().alias("other_fields"), "cells"))
    order = [c for c in venues.columns if c != "cells"]
    found = cut_lineage(found_fields(venues))
    fields = found.limit(MAX_FIELDS + 1).collect()
    if len(fields) > MAX_FIELDS:
        raise ValueError(f"more than {MAX_FIELDS} different fields; their names are probably data")
    changes.write_tables({
        "venue": venues.select(*order, *field_columns(fields, order)),
        "fields": found,
        "unreadable": current.where(F.col("records").isNull()).drop("records"),
        "without_id": records.where(F.col("venue_id").isNull()).select("dataset_id", "page_id", "at", F.to_json("cells").alias("cells")),
        "missing": missing_pages(current),
    }, out)
    return spark.read.parquet(f"{out}/venue").select(*order)


def venue_changes(catalog: DataFrame, pages: DataFrame, category: str = CATERING) -> DataFrame:
    """Venues that opened, closed or changed between the last two downloads of each dataset, and the fields that changed.

    A dataset with a single download is left out.  Where a page of the later
    download is missing nothing counts as closed, where one of the earlier
    is missing nothing as opened.
    """
    datasets = bounded_broadcast(category_datasets(catalog, category))
    both = with_records(latest_downloads(pages.join(datasets, "dataset_id", "left_semi"), 2))
    readable = F.max(F.col("records").isNotNull()).alias("read")
    whole = both.groupBy("dataset_id", "age", "skip").agg(readable).groupBy("dataset_id").agg(
        F.min(F.when(F.col("age") == 1, F.col("read"))).alias("later_whole"), F.min(F.when(F.col("age") == 2, F.col("read"))).alias("earlier_whole")
    )
    values = F.struct(*[field_text(f).alias(f) for f in COMPARED_FIELDS])
    records = cells_of(both).where(F.col("venue_id").isNotNull()).select("dataset_id", "venue_id", "age", "page_id", "at", values.alias("values"))
    sent = F.struct("page_id", "at")
    of = lambda age: F.max_by("values", F.when(F.col("age") == age, sent)).alias("later" if age == 1 else "earlier")
    seen = lambda age: F.max(F.col("age") == age).alias("in_later" if age == 1 else "in_earlier")
    venues = records.groupBy("dataset_id", "venue_id").agg(of(1), of(2), seen(1), seen(2)).join(whole.where("earlier_whole is not null"), "dataset_id")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"later.{f}").eqNullSafe(F.col(f"earlier.{f}")), F.lit(f)) for f in COMPARED_FIELDS]))
    change = (
        F.when(F.col("in_later") & ~F.col("in_earlier"), F.when(F.col("earlier_whole"), F.lit("opened")))
        .when(~F.col("in_later"), F.when(F.col("later_whole"), F.lit("closed")))
        .when(F.size(differ) > 0, F.lit("changed"))
    )
    told = venues.select("dataset_id", "venue_id", change.alias("change"), differ.alias("fields")).where(F.col("change").isNotNull())
    return told.withColumn("fields", F.when(F.col("change") == "changed", F.col("fields")).otherwise(F.array().cast("array<string>")))


def load_venues_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest saved download of all catering datasets as one venue table."""
    return load_venues(spark, read_table(spark, base_dir, "portal_catalog"), read_table(spark, base_dir, "portal_page"), work_dir(spark, "venue_portal_load"))


def venue_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed among catering venues between the last two downloads."""
    return venue_changes(read_table(spark, base_dir, "portal_catalog"), read_table(spark, base_dir, "portal_page"))
