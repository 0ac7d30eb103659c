"""Paged ingest from an open-data catalog.

The portal lists categories, each naming its datasets; a dataset is read
by asking for its record count and then for pages of ``page_size``
records (``$skip`` / ``$top``).  Each record carries its fields in a
``Cells`` object.

The portal is a Spark data source with one partition per page: executors
fetch the pages through a transport object, each page is retried by itself, and
what follows (flattening, writing) runs in as many tasks.  Records are
flattened with ``from_json`` against an explicit schema, so a record that
lacks a field gets a null there instead of shifting the other columns;
``plans.portal`` reads saved pages with all the fields they have.
The result should be landed once (written to a table): every action on
the unlanded DataFrame calls the portal again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from samovar.session import ship_package
from samovar.sources.files import read_file

PAGE_SIZE = 1000
MAX_PARTITIONS = 10_000
ATTEMPTS, PAUSE_SECONDS = 4, 1.0

# Feed field → column of the venue table, in table order.
VENUE_FIELDS = (
    ("ID", "venue_id"),
    ("Name", "name"),
    ("TypeObject", "type_object"),
    ("AdmArea", "adm_area"),
    ("District", "district"),
    ("IsNetObject", "is_net_object"),
    ("OperatingCompany", "operating_company"),
    ("Longitude_WGS84", "longitude_wgs84"),
    ("Latitude_WGS84", "latitude_wgs84"),
    ("SeatsCount", "seats_count"),
    ("geoData", "geo_data"),
)
_CELL_TYPES = {"SeatsCount": T.IntegerType()}
CELLS_SCHEMA = T.StructType([T.StructField(f, _CELL_TYPES.get(f, T.StringType())) for f, _ in VENUE_FIELDS])
PAGE_SCHEMA = T.ArrayType(T.StructType([T.StructField("Cells", CELLS_SCHEMA)]))
CATALOG_SCHEMA = T.StructType(
    [T.StructField("categories", T.ArrayType(T.StructType([
        T.StructField("Name", T.StringType()), T.StructField("Datasets", T.ArrayType(T.LongType())),
    ])))]
)


@dataclass(frozen=True)
class SavedPages:
    """A transport that answers from saved responses in a shared folder.

    Layout: ``<folder>/<dataset_id>/count`` holds the record count and
    ``<folder>/<dataset_id>/<skip>.json`` the page starting at ``skip``.
    A live transport offers the same two methods over HTTP.
    """

    folder: str

    def count(self, dataset_id: int) -> int:
        return int(read_file(f"{self.folder}/{dataset_id}/count"))

    def page(self, dataset_id: int, skip: int, top: int) -> str:
        records = json.loads(read_file(f"{self.folder}/{dataset_id}/{skip}.json"))
        return json.dumps(records[:top], ensure_ascii=False)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog document(s) at ``path``, one JSON object per line."""
    return spark.read.schema(CATALOG_SCHEMA).json(path)


def catalog_datasets(catalog: DataFrame, category: str) -> DataFrame:
    """Dataset ids of the first category whose name equals ``category``."""
    first = F.get(F.filter("categories", lambda c: c["Name"] == F.lit(category)), 0)
    return catalog.select(F.explode_outer(first["Datasets"]).alias("dataset_id")).where(F.col("dataset_id").isNotNull())


@dataclass
class Pages(InputPartition):
    """Some pages of one dataset, one after another."""

    dataset_id: int
    skips: range


def plan_pages(counts: dict[int, int], page_size: int = PAGE_SIZE, max_partitions: int = MAX_PARTITIONS) -> list[Pages]:
    """One partition per page; of very many pages, several neighbours share one.

    0 records need no page, 1 to page_size need one, page_size + 1 need two.
    """
    pages = sum(-(-count // page_size) for count in counts.values())
    step = page_size * max(1, -(-pages // max_partitions))
    return [Pages(dataset, range(start, min(start + step, count), page_size)) for dataset, count in counts.items() for start in range(0, count, step)]


def retried(call, *args, attempts: int = ATTEMPTS, pause: float = PAUSE_SECONDS):
    """The call's result; a failed call is repeated after a pause that doubles each time."""
    for attempt in range(1, attempts + 1):
        try:
            return call(*args)
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(pause * 2 ** (attempt - 1))


class PortalReader(DataSourceReader):
    def __init__(self, transport, datasets: list[int], page_size: int) -> None:
        self.transport, self.datasets, self.page_size = transport, datasets, page_size

    def partitions(self) -> list[Pages]:
        return plan_pages({d: retried(self.transport.count, d) for d in self.datasets}, self.page_size)

    def read(self, partition: Pages) -> Iterator[tuple[int, int, str]]:
        for skip in partition.skips:
            yield partition.dataset_id, skip, retried(self.transport.page, partition.dataset_id, skip, self.page_size)


def portal_source(transport) -> type[DataSource]:
    """A data source named ``portal`` that reads through ``transport``.

    Options: ``datasets`` (ids, parted by commas) and ``page_size``.  One row
    per page: ``dataset_id``, ``skip`` and the raw ``body``.
    """

    class Portal(DataSource):
        @classmethod
        def name(cls) -> str:
            return "portal"

        def schema(self) -> str:
            return "dataset_id long, skip long, body string"

        def reader(self, schema: T.StructType) -> PortalReader:
            datasets = [int(d) for d in self.options["datasets"].split(",") if d]
            return PortalReader(transport, datasets, int(self.options.get("page_size", PAGE_SIZE)))

    return Portal


def flatten_records(pages: DataFrame) -> DataFrame:
    """One venue row per record of every page, in the venue table's columns."""
    records = pages.select("dataset_id", F.explode(F.from_json("body", PAGE_SCHEMA)).alias("r"))
    cols = [F.col(f"r.Cells.{field}").alias(name) for field, name in VENUE_FIELDS]
    flat = records.select(*cols, "dataset_id")
    order = [name for _, name in VENUE_FIELDS]
    return flat.select(order[0], "dataset_id", *order[1:])


def paged_scan(spark: SparkSession, catalog_path: str, category: str, transport, page_size: int = PAGE_SIZE) -> DataFrame:
    """Venue rows of every non-empty dataset of ``category``."""
    ship_package(spark)
    datasets = [r.dataset_id for r in catalog_datasets(read_catalog(spark, catalog_path), category).collect()]  # as the catalog lists them
    spark.dataSource.register(portal_source(transport))
    return flatten_records(spark.read.format("portal").options(datasets=",".join(map(str, datasets)), page_size=page_size).load())
