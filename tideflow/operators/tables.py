"""Table maintenance: change logs, soft deletes and splitting wide records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.ordered import running
from tideflow.sources.tables import write_next_version


def last_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the change with the highest seq (redelivered copies counted once)."""
    once = changes.distinct()
    last = once.groupBy(key).agg(F.max(F.struct("seq", "op", "after")).alias("_c"))
    return last.select(key, F.col("_c.seq").alias("seq"), F.col("_c.op").alias("op"), F.col("_c.after").alias("after"))


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The snapshot after a change log: insert and update replace the row, delete removes it.

    Per key only the last change by seq matters. Keys without changes keep
    their row; an insert or update of an unknown key adds it; a delete of an
    unknown key does nothing.
    """
    last = last_changes(changes, key)
    kept = snapshot.join(last.select(key), key, "left_anti")
    fields = [c for c in snapshot.columns if c != key]
    upserts = last.where(F.col("op") != "delete").select(key, *[F.col(f"after.{c}").alias(c) for c in fields])
    return kept.unionByName(upserts)


def version_history(snapshot: DataFrame, changes: DataFrame, key: str = "id", bucket: Column | None = None) -> DataFrame:
    """Every version of every row: key, version, valid_from, valid_to and the other columns of ``snapshot``.

    The snapshot's row is a key's first version, each insert or update gives the next
    one, and any change ends the version before it. Only ``seq`` orders changes.
    ``bucket`` rises with ``seq`` and splits keys with many changes; rows without a seq belong in its first value.
    """
    fields = [c for c in snapshot.columns if c != key]
    # The snapshot's row comes before all changes: it has no seq, and nulls sort first.
    steps = snapshot.select(key, F.struct(*fields).alias("after")).unionByName(
        changes.distinct().select(key, "seq", "commit_time", "op", "after"), allowMissingColumns=True)
    gives_row = F.coalesce(F.col("op") != "delete", F.lit(True))
    steps = running(steps, {"version": ("sum", gives_row.cast("int"))}, [key], [F.col("seq").asc_nulls_first()], bucket)
    later = {"_next": ("min", F.struct("seq", "commit_time"))}
    steps = running(steps, later, [key], [F.col("seq").desc_nulls_last()], None if bucket is None else -bucket, inclusive=False)
    return steps.where(gives_row).select(
        key, F.col("version").cast("long").alias("version"), F.col("commit_time").alias("valid_from"),
        F.col("_next.commit_time").alias("valid_to"), *[F.col(f"after.{c}").alias(c) for c in fields])


def soft_delete(table: DataFrame, ids: DataFrame, key: str = "id", status: str = "status",
                deleted_code: int = 3) -> DataFrame:
    """Every row kept; requested keys get ``status = deleted_code`` and ``deleted = true``."""
    req = ids.select(F.col(key).alias("_rk")).distinct().withColumn("_req", F.lit(True))
    out = table.join(req, table[key] == req["_rk"], "left").drop("_rk")
    hit = F.coalesce(F.col("_req"), F.lit(False))
    return out.withColumn(status, F.when(hit, F.lit(deleted_code)).otherwise(F.col(status))).withColumn(
        "deleted", hit).drop("_req")


def soft_delete_changes(table: DataFrame, ids: DataFrame, next_seq: Column, commit_time: Column,
                        key: str = "id", status: str = "status", deleted_code: int = 3) -> DataFrame:
    """The soft deletes as change-log rows: an ``update`` carrying the row with its new status."""
    marked = soft_delete(table, ids, key, status, deleted_code).where("deleted").drop("deleted")
    fields = [c for c in table.columns if c != key]
    return marked.select(next_seq.alias("seq"), commit_time.alias("commit_time"), F.lit("update").alias("op"), key,
                         F.struct(*[F.col(c) for c in fields]).alias("after"))


def split_records(df: DataFrame, key: str, parent_cols: Sequence[str], child_cols: Sequence[str],
                  parent_path: str, child_path: str, child_filter: Column | None = None,
                  child_key: str | None = None) -> tuple[str, str]:
    """Write a wide record as a parent table and a child table sharing ``key``.

    Each table is written as one committed version, so a failed run leaves no
    half-written table behind; re-running writes the same rows again.
    """
    parent = df.select(*parent_cols)
    child_src = df if child_filter is None else df.where(child_filter)
    child = child_src.select(F.col(key).alias(child_key or key), *child_cols)
    write_next_version(parent, parent_path)
    write_next_version(child, child_path)
    return parent_path, child_path
