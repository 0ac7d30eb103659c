"""Session settings and the shared work folder.

Jobs that write snapshots, quarantine tables or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, S3, ...), so that a lost executor
or a restarted job finds what was written before.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: a UTC clock (timestamps are local wall
# time without zone), ANSI arithmetic, and adaptive execution so that
# shuffle partitions are coalesced, skewed join partitions are split and
# small join sides are broadcast once their real size is known.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python UDFs receive whole e-mails; 1,000 rows and 32 MB per Arrow batch keep
    # a worker's memory bounded even for large messages.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
    # JSON from elsewhere may name a field twice; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # What streams remember lies on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without a count of its rows, state is written without looking each key up first.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Both sides of a join share one store per partition.  A stream begun with
    # another format keeps it: the checkpoint names it.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Settings that only take effect when the context starts: remove checkpoint
# files once their DataFrame is no longer referenced.
STARTUP_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(master: str | None = None, app_name: str = "samovar", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **STARTUP_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the session-level job settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a job never falls back to a folder that
    only one machine can see, and raises instead.  Only a ``local[...]``
    session, where every task runs on one machine, gets a scratch folder
    of its own when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop): every task runs on this
        # machine, so a private scratch folder is as shared as it gets.
        root = tempfile.mkdtemp(prefix="samovar-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs that write"
        )
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and read it back.

    Used for small intermediates (per-driver totals, per-campaign rates, a
    month of report rows) that several later steps read: the expensive join
    below them then runs once, and a lost executor re-reads the checkpoint
    instead of recomputing the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/samovar/{job}/{run_id or uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (as ``--py-files`` does).

    pandas UDFs defined in the package are unpickled on the executors, which
    must be able to import it.  The package is zipped once per context on
    the driver and added with ``addPyFile``; Spark serves that file to every
    executor, so it need not lie on shared storage.
    """
    global _SHIPPED
    if _SHIPPED == id(spark.sparkContext):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="samovar-pkg-"), "samovar.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED = id(spark.sparkContext)


_SHIPPED: int | None = None
