"""Item catalog jobs: change log, active items, pages, split, soft deletes and cache export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import tables as tbl
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_of, running_rank
from tideflow.operators.transforms import active_rows
from tideflow.session import new_run_dir
from tideflow.sources.cache import export_json, read_back_json
from tideflow.sources.tables import read_latest, read_table, write_and_read_back, write_next_version

ITEM_COLUMNS = ["id", "name", "title", "price", "image", "category", "brand", "spec", "status", "create_time",
                "update_time"]
STOCK_COLUMNS = ["stock", "sold"]


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_catalog")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_changes")


def applied_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog snapshot after the whole change log (not written)."""
    return tbl.apply_changes(_catalog(spark, tables_dir), _changes(spark, tables_dir))


def catalog_apply_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the snapshot after the change log as a new table version and read it back."""
    root = out_dir or new_run_dir(spark, "item_catalog")
    write_next_version(applied_changes(spark, tables_dir), root)
    return read_latest(spark, root)


CATALOG_APPLY_CHANGES_SQL = """WITH changes AS (SELECT DISTINCT * FROM item_changes),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM changes)
SELECT * FROM item_catalog WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, after.name, after.title, after.price, after.image, after.category, after.brand, after.spec,
       after.status, after.stock, after.sold, after.create_time, after.update_time
FROM last WHERE rn = 1 AND op <> 'delete'"""


def catalog_history(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every version of every item with the time it was valid; the versions without an end are today's catalog."""
    changes = _changes(spark, tables_dir)
    return tbl.version_history(_catalog(spark, tables_dir), changes, bucket=bucket_of(changes, F.col("seq"), rows_per_bucket))


CATALOG_HISTORY_SQL = """WITH steps AS (
  SELECT id, NULL AS seq, NULL AS commit_time, 'snapshot' AS op, name, title, price, image, category, brand, spec, status,
         stock, sold, create_time, update_time FROM item_catalog
  UNION ALL
  SELECT id, seq, commit_time, op, after.name, after.title, after.price, after.image, after.category, after.brand, after.spec,
         after.status, after.stock, after.sold, after.create_time, after.update_time FROM (SELECT DISTINCT * FROM item_changes)),
timed AS (
  SELECT *, lead(commit_time) OVER w AS valid_to, count(*) FILTER (op <> 'delete') OVER w AS version
  FROM steps WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id, version, commit_time AS valid_from, valid_to, name, title, price, image, category, brand, spec, status, stock, sold,
       create_time, update_time
FROM timed WHERE op <> 'delete'"""


def catalog_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that are not deleted (status 3); a null status is dropped too."""
    return active_rows(_catalog(spark, tables_dir)).select("id", "name", "status", "stock")


CATALOG_ACTIVE_SQL = "SELECT id, name, status, stock FROM item_catalog WHERE status <> 3"


def catalog_pages(spark: SparkSession, tables_dir: str, size: int = 5,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Active items by id in numbered pages of five, each row with the total count."""
    items = active_rows(_catalog(spark, tables_dir)).select("id", "name", "price", "stock", "sold")
    total = items.agg(F.count(F.lit(1))).scalar()
    ranked = running_rank(items, "_rank", [], [F.col("id")], bucket_of(items, F.col("id"), rows_per_bucket))
    return ranked.select(
        (F.floor((F.col("_rank") - 1) / size) + 1).cast("long").alias("page"),
        ((F.col("_rank") - 1) % size + 1).cast("int").alias("pos"),
        "id", "name", "price", "stock", "sold", total.alias("total"))


CATALOG_PAGES_SQL = """SELECT CAST((rk - 1) // 5 + 1 AS BIGINT) AS page, CAST((rk - 1) % 5 + 1 AS INTEGER) AS pos,
       id, name, price, stock, sold, total
FROM (SELECT *, row_number() OVER (ORDER BY id) AS rk, count(*) OVER () AS total
      FROM item_catalog WHERE status <> 3)"""


def catalog_split_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write the item table and the stock table sharing the item id; returns their folders."""
    root = out_dir or new_run_dir(spark, "catalog_split")
    return tbl.split_records(_catalog(spark, tables_dir), "id", ITEM_COLUMNS, STOCK_COLUMNS,
                             f"{root}/items", f"{root}/stock", child_key="item_id")


def catalog_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock table written by the split, read back."""
    _, stock = catalog_split_tables(spark, tables_dir)
    return read_latest(spark, stock)


CATALOG_SPLIT_SQL = "SELECT id AS item_id, stock, sold FROM item_catalog"


def _delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changes(spark, tables_dir).where(F.col("op") == "delete").select("id")


def catalog_soft_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with status 3 where a delete was requested; no item is removed.

    The status changes are appended to the change log as updates.
    """
    append_soft_deletes(spark, tables_dir, f"{new_run_dir(spark, 'soft_delete')}/item_changes")
    out = tbl.soft_delete(_catalog(spark, tables_dir), _delete_requests(spark, tables_dir))
    return out.select("id", "status", "deleted")


def append_soft_deletes(spark: SparkSession, tables_dir: str, log: str) -> None:
    """Append the soft deletes to the change log at ``log``, numbered after the last change."""
    soft_delete_log_rows(spark, tables_dir).write.mode("append").parquet(log)


def soft_delete_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The soft deletes as update rows for the change log, numbered after its last seq."""
    changes = _changes(spark, tables_dir)
    last_seq = changes.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    catalog = _catalog(spark, tables_dir)
    rows = tbl.soft_delete_changes(catalog, _delete_requests(spark, tables_dir), F.lit(0), F.current_timestamp())
    ranked = running_rank(rows.drop("seq"), "_n", [], [F.col("id")], bucket_of(rows, F.col("id")))
    return ranked.select((last_seq + F.col("_n")).alias("seq"), "commit_time", "op", "id", "after")


CATALOG_SOFT_DELETE_SQL = """SELECT id,
       CASE WHEN id IN (SELECT id FROM item_changes WHERE op = 'delete') THEN 3 ELSE status END AS status,
       id IN (SELECT id FROM item_changes WHERE op = 'delete') AS deleted
FROM item_catalog"""


def catalog_cache_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two entries per item: ``item:id:<id>`` (item fields) and ``item:stock:id:<id>`` (id, stock, sold)."""
    catalog = _catalog(spark, tables_dir)
    items = export_json(catalog, "item:id:", "id", ITEM_COLUMNS)
    stock = export_json(catalog, "item:stock:id:", "id", ["id", *STOCK_COLUMNS])
    return items.unionByName(stock)


def catalog_cache_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the item cache snapshot and return it as read back from storage."""
    return write_and_read_back(catalog_cache_entries(spark, tables_dir), "item_cache")


def catalog_cache_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed read-back of the item cache: (item rows, stock rows)."""
    entries = catalog_cache_export(spark, tables_dir)
    schema = _catalog(spark, tables_dir).schema
    item_schema = type(schema)([f for f in schema.fields if f.name in ITEM_COLUMNS])
    stock_schema = type(schema)([f for f in schema.fields if f.name in ["id", *STOCK_COLUMNS]])
    items = read_back_json(entries.where(F.col("cache_key").startswith("item:id:")), item_schema)
    stock = read_back_json(entries.where(F.col("cache_key").startswith("item:stock:id:")), stock_schema)
    return items, stock
