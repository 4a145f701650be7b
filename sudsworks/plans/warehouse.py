"""Stored tables: publish several tables together, reopen them, scan one by name.

A publish writes every table to a new folder under the warehouse root. The session catalog holds a view for
each table. Before the switch, the views are made to show the new folders if a manifest names the new version, else the old
ones; then the manifest is written. So all tables switch at that one moment, and a run that stops or
fails earlier leaves readers with the old tables. At last the views are reduced to the new folders.

The warehouse root defaults to the session's ``spark.sql.warehouse.dir``, the
shared location a cluster names for its tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_DIR = "_manifests"


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder that holds the stored tables."""
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def shared_scratch(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder, else the warehouse."""
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (ckpt or f"{warehouse_root(spark)}/_state").rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one run's state under the shared scratch folder."""
    return f"{shared_scratch(spark)}/{prefix}-{_new_version()}"


def merged_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of the table ``name`` that the export files in ``source`` are merged into; always the same one."""
    return f"{warehouse_root(spark)}/_upserts/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _show(spark: SparkSession, name: str, query: str) -> None:
    """Make ``name`` in the session catalog show what ``query`` gives."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType not in ("VIEW", "TEMPORARY"):
        spark.sql(f"DROP TABLE `{name}`")  # of a catalog that held tables, not views
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")


def _rows_of(path: str) -> str:
    return f"SELECT * FROM parquet.`{path}`"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], root: str | None = None,
                   sort_within: dict[str, list[str]] | None = None) -> DataFrame:
    """Write ``frames`` as new versions of the named tables, all or none.

    Returns one row per table with ``table_name`` and ``row_count``. If anything fails before
    the switch, the folders written by this run are removed, and readers keep the tables they had.
    """
    base, version, sort_within = warehouse_root(spark, root), _new_version(), sort_within or {}
    manifests = f"{base}/{MANIFEST_DIR}"
    paths = {name: f"{base}/{name}/v={version}" for name in frames}
    try:
        for name, df in frames.items():
            out = df.sortWithinPartitions(*sort_within[name]) if name in sort_within else df
            out.write.mode("errorifexists").parquet(paths[name])
        counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
        old = _published(spark, root)
        for r in old.filter(F.col("table_name").isin(list(frames))).collect() if old else []:  # one row per table
            switched = f"(SELECT count(*) FROM json.`{manifests}` WHERE version = '{version}') > 0"
            if spark.read.parquet(r.path).schema == spark.read.parquet(paths[r.table_name]).schema:
                _show(spark, r.table_name, f"{_rows_of(paths[r.table_name])} WHERE {switched} UNION ALL {_rows_of(r.path)} WHERE NOT {switched}")
        manifest = spark.createDataFrame([(n, paths[n], c) for n, c in counts.items()], "table_name string, path string, row_count bigint")
        manifest.withColumn("version", F.lit(version)).coalesce(1).write.mode("errorifexists").json(f"{manifests}/version={version}")
    except BaseException:
        open_tables(spark, root)
        for path in paths.values():
            remove_folder(spark, path)
        raise
    for name, path in paths.items():
        _show(spark, name, _rows_of(path))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def _published(spark: SparkSession, root: str | None) -> DataFrame | None:
    """``table_name``, ``path`` and ``row_count`` of the newest version of every stored table, if there is any."""
    try:
        manifests = spark.read.schema(
            "table_name string, path string, row_count bigint, version string"
        ).json(f"{warehouse_root(spark, root)}/{MANIFEST_DIR}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no table was ever published under this root
    newest = F.max_by(F.struct("path", "row_count"), "version").alias("v")
    return manifests.groupBy("table_name").agg(newest).select("table_name", "v.path", "v.row_count")


def open_tables(spark: SparkSession, root: str | None = None) -> list[str]:
    """Register the newest committed version of every stored table; return their names."""
    stored = _published(spark, root)
    rows = stored.collect() if stored else []  # one row per stored table name
    for row in rows:
        _show(spark, row["table_name"], _rows_of(row["path"]))
    return sorted(r["table_name"] for r in rows)


def stored_tables(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The stored tables (``table_name``) and the rows each one holds (``row_count``), to choose one from."""
    stored = _published(spark, root)
    if stored is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return stored.select("table_name", "row_count").orderBy("table_name")


def list_tables(spark: SparkSession) -> list[str]:
    """Names of the tables in the session catalog."""
    return sorted(t.name for t in spark.catalog.listTables())


def scan_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The rows of the stored table ``name``, reopening the warehouse if needed."""
    if name not in list_tables(spark):
        open_tables(spark, root)
    if name not in list_tables(spark):
        raise ValueError(f"no stored table named {name!r}; stored: {list_tables(spark)}")
    return spark.table(name)
