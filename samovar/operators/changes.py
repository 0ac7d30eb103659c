"""Table changes as new snapshots.

Parquet folders do not support UPDATE or DELETE, and overwriting a folder
that the same plan reads destroys it.  Every change therefore writes a new
snapshot folder; a set of tables becomes visible only when a manifest is
written after all of them, so a job stopped half-way leaves nothing
published and a rerun writes the same snapshot again.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from samovar.session import checkpoint_root


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append a nullable column of type ``dtype``, null in every row."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def apply_defaults(df: DataFrame, defaults: dict[str, Column], schema_order: Sequence[str] | None = None) -> DataFrame:
    """Fill columns that are absent from ``df`` with their default.

    Only a missing column takes its default; an explicit null stays null,
    as a column DEFAULT behaves in SQL.
    """
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out.select(*schema_order) if schema_order else out


def update_where(df: DataFrame, keys: DataFrame, key: str, updates: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` with ``updates`` applied where ``key`` is in ``keys``.

    ``keys`` holds one column named ``key`` with distinct values.
    """
    marked = df.join(keys.select(F.col(key).alias("_k"), F.lit(True).alias("_hit")), F.col(key) == F.col("_k"), "left")
    cols = [F.when(F.col("_hit"), updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c) for c in df.columns]
    return marked.select(*cols)


def delete_returning(df: DataFrame, doomed: DataFrame, key: str, doomed_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (survivors, deleted) by membership of ``key`` in ``doomed``."""
    dk = doomed.select(F.col(doomed_key or key).alias("_dk"))
    cond = F.col(key) == F.col("_dk")
    return df.join(dk, cond, "left_anti"), df.join(dk, cond, "left_semi")


def assign_ids(df: DataFrame, start: Column | int, id_col: str = "id") -> DataFrame:
    """Give every row a distinct consecutive id start, start + 1, ...

    Distributed, without sorting everything in one task: each partition is
    counted (one small row per partition), the counts become offsets, and
    each row adds its position inside its partition.  The input is
    checkpointed first so that both passes see the same rows in the same
    partitions even if an executor is lost in between.
    """
    checkpoint_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    tagged = stable.withColumn("_ai_pid", F.spark_partition_id()).withColumn("_ai_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row position inside the partition in the lower 33.
    tagged = tagged.withColumn("_ai_slot", F.col("_ai_mid") - F.shiftleft(F.col("_ai_pid").cast("long"), 33))
    sizes = tagged.groupBy("_ai_pid").agg(F.count(F.lit(1)).alias("_ai_size"))
    offsets = sizes.select(
        "_ai_pid",
        (F.sum("_ai_size").over(Window.orderBy("_ai_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_ai_offset"),
    ).select("_ai_pid", F.coalesce(F.col("_ai_offset"), F.lit(0)).alias("_ai_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One offset row per partition: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_ai_pid").withColumn(
        id_col, (start_col + F.col("_ai_offset") + F.col("_ai_slot")).cast("long")
    )
    return out.drop("_ai_pid", "_ai_mid", "_ai_slot", "_ai_offset")


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.id``; on delete: cascade or no_action."""

    child: str
    column: str
    parent: str
    on_delete: str = "no_action"


class DeleteRefused(RuntimeError):
    """A delete would leave rows referencing deleted parents through a no-action key."""


def cascade_delete(tables: dict[str, DataFrame], table: str, doomed: DataFrame, keys: Sequence[ForeignKey]) -> dict[str, DataFrame]:
    """Delete rows ``doomed`` (one ``id`` column) from ``table`` and follow the keys.

    Children on a cascade key are deleted in turn; a child on a no-action
    key that still references a deleted row refuses the whole delete (the
    emptiness check stops at the first blocking row).  Returns every
    changed table as its survivors; unchanged tables are not returned.
    """
    pending = [(table, doomed.select("id"))]
    out: dict[str, DataFrame] = {}
    while pending:
        name, ids = pending.pop()
        current = out.get(name, tables[name])
        out[name] = current.join(ids.select(F.col("id").alias("_dk")), F.col("id") == F.col("_dk"), "left_anti")
        for key in keys:
            if key.parent != name:
                continue
            child = out.get(key.child, tables[key.child])
            hit = child.join(ids.select(F.col("id").alias("_pk")), F.col(key.column) == F.col("_pk"), "left_semi")
            if key.on_delete == "cascade":
                pending.append((key.child, hit.select("id")))
            elif not hit.isEmpty():
                raise DeleteRefused(f"{key.child}.{key.column} still references deleted {name} rows")
    return out


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; the folder appears only at job commit."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by ``keys`` with a few files per key value, and read it back.

    Rows are first clustered by the keys.  Adaptive execution merges small
    key values into one task and splits large ones by size, so a value
    holding a third of all rows is written by many tasks.  An empty table
    reads back empty.
    """
    df.hint("rebalance", *[F.col(k) for k in keys]).write.mode(mode).partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(tables: dict[str, DataFrame], base: str, max_parallel: int = 4) -> None:
    """Write several independent tables to ``base/<name>`` as concurrent jobs.

    Each write is its own Spark job; submitting them from a few threads
    lets the scheduler run the tasks of small tables side by side instead
    of leaving executors idle between jobs.  Any failure is raised after
    all writes have ended.
    """
    if not tables:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = [pool.submit(write_table, df, f"{base}/{name}") for name, df in tables.items()]
    for future in futures:
        future.result()


MANIFEST_SCHEMA = "table_name string, path string, rows bigint"


def read_if_present(spark: SparkSession, kind: str, path: str, schema: str) -> DataFrame | None:
    """The files at ``path``, or None if there are none; any other failure is raised."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_manifest(spark: SparkSession, root: str, snapshot_id: str) -> DataFrame | None:
    """The manifest of snapshot ``snapshot_id`` if it was published, else None.

    A manifest folder appears only when its write job commits, so its
    presence means every table of the snapshot was written before.
    """
    return read_if_present(spark, "json", f"{root}/manifests/{snapshot_id}/*.json", MANIFEST_SCHEMA)


def publish_snapshot(
    spark: SparkSession, root: str, snapshot_id: str, tables: dict[str, DataFrame], extra: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Write every table of a snapshot, then its manifest.

    Layout: ``root/snapshots/<id>/<table>`` and ``root/manifests/<id>``.
    The manifest, written last, names each table and its row count; a
    reader treats a snapshot without manifest as absent.  A published
    snapshot is never rewritten: publishing an id again returns the
    existing manifest, while a run stopped before its manifest is simply
    redone.  Returns the manifest as read back from storage.
    """
    existing = published_manifest(spark, root, snapshot_id)
    if existing is not None:
        return existing
    base = f"{root}/snapshots/{snapshot_id}"
    everything = {**tables, **(extra or {})}
    write_tables(everything, base)
    names = list(everything)
    counts = [
        spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(f"{base}/{name}").alias("path"), "rows"
        )
        for name in names
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    manifest_path = f"{root}/manifests/{snapshot_id}"
    manifest.coalesce(1).write.mode("overwrite").json(manifest_path)
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path)


def mark_current(spark: SparkSession, root: str, snapshot_id: str) -> None:
    """Record that snapshot ``snapshot_id`` is the current one from now on, also if it was published before."""
    now = spark.range(1).select(F.lit(snapshot_id).alias("snapshot_id"), F.current_timestamp().alias("since"))
    now.write.mode("append").json(f"{root}/current")


def current_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest of the snapshot that was marked last, or None before the first."""
    marks = read_if_present(spark, "json", f"{root}/current", "snapshot_id string, since timestamp")
    return None if marks is None else published_manifest(spark, root, marks.agg(F.max_by("snapshot_id", "since")).first()[0])


def read_snapshot_table(spark: SparkSession, root: str, snapshot_id: str, name: str) -> DataFrame:
    """Read one table of a published snapshot; fails if it is unpublished."""
    manifest = published_manifest(spark, root, snapshot_id)
    if manifest is None or manifest.where(F.col("table_name") == name).isEmpty():
        raise FileNotFoundError(f"table {name} is not part of published snapshot {snapshot_id}")
    return spark.read.parquet(f"{root}/snapshots/{snapshot_id}/{name}")
