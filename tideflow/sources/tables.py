"""Table scans and versioned table writes.

Tables are Parquet folders or files named after the table. A versioned table
is a folder of complete versions ``v=<n>``; each version is written by one
Spark job and counts only once Spark's commit marker ``_SUCCESS`` is in place,
so readers never see a half-written version.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideflow.session import new_run_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Full scan of one table; Catalyst prunes columns and pushes filters into it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per record of a log whose redelivered rows are identical copies.

    Copies agree in every column, so a hash-based ``distinct`` over the
    selected columns (which must include the record id) drops them; unlike
    ``dropDuplicates([id])`` it needs no sort-based ``first`` aggregate.
    """
    return df.distinct()


_VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions of a versioned table: number -> folder."""
    found: dict[int, str] = {}
    local = _local(root)
    if local is not None:
        if not os.path.isdir(local):
            return found
        names = os.listdir(local)
        for name in sorted(names):
            m = _VERSION.match(name)
            if m and os.path.exists(os.path.join(local, name, "_SUCCESS")):
                found.setdefault(int(m.group(1)), f"{root}/{name}")
        return found
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return found
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.setdefault(int(m.group(1)), f"{root}/{name}")
    return found


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    keys = [v for v in versions if below is None or v < below]
    if not keys:
        return None
    v = max(keys)
    return v, versions[v]


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` unless that version is already committed.

    A retry after a failure writes a fresh folder for the same number; the first
    committed folder of a number wins, and equal inputs give equal versions.
    """
    spark = df.sparkSession
    existing = committed_versions(spark, root).get(version)
    if existing:
        return existing
    path = f"{root}/v={version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def write_next_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version after all committed ones."""
    newest = latest_version(df.sparkSession, root)
    return write_version(df, root, newest[0] + 1 if newest else 0)


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    got = latest_version(spark, root)
    if got is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(got[1])


def write_and_read_back(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as version 0 of a fresh table for ``job`` and read it back."""
    spark = df.sparkSession
    root = new_run_dir(spark, job)
    write_version(df, root, 0)
    return read_latest(spark, root)
