"""Safe writes on plain Parquet folders.

Plain Parquet has no transactions, so tables that are rewritten as a whole
(history, wide log, user catalog) are published as versions: each run writes
a new ``v=<id>`` folder and readers take the newest one that Spark committed
(it holds ``_SUCCESS``). A job never overwrites the folder it reads from.
Append-only tables are partitioned by run, and a replay of a run overwrites
only its own partition (dynamic partition overwrite).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Hexadecimal keys, which fill most of the warehouse, take half the space of Spark's
# default with this.
COMPRESSION = {"parquet": "zstd"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def new_version_id() -> str:
    """Version ids sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    return [d for d in list_dirs(spark, table)
            if d.startswith("v=") and exists(spark, f"{table}/{d}/_SUCCESS")]


def _writer(df: DataFrame, mode: str, fmt: str) -> DataFrameWriter:
    writer = df.write.mode(mode).format(fmt)
    return writer.option("compression", COMPRESSION[fmt]) if fmt in COMPRESSION else writer


def publish_version(df: DataFrame, table: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new complete version of ``table``; return its path."""
    path = f"{table.rstrip('/')}/v={new_version_id()}"
    _writer(df, "errorifexists", fmt).save(path)
    return path


def latest_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return f"{table.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet",
                schema=None) -> DataFrame | None:
    """The newest committed version of ``table``, or None when there is none."""
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_run_partition(df: DataFrame, table: str, run_col: str,
                        fmt: str = "parquet") -> None:
    """Append one run's rows as partition ``run_col=<n>``; a replay of the same
    run replaces only that partition."""
    (_writer(df, "overwrite", fmt).option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_col).save(table))


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None when it is missing or holds no data file
    yet (a partitioned write of no rows leaves only the commit marker)."""
    from pyspark.errors import AnalysisException
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def checkpoint_table(df: DataFrame, folder: str) -> DataFrame:
    """Cut lineage by writing ``df`` to a shared folder and reading it back."""
    _writer(df, "errorifexists", "parquet").save(folder)
    return df.sparkSession.read.parquet(folder)
