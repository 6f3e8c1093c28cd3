"""Flash-sale, catalog, text and cache jobs against their reference SQL and sequential models."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same, spark_rows
from tideflow.operators.tables import apply_changes
from tideflow.plans import cache, catalog, commerce, text

CASES = [
    (commerce.flash_sale_allocation, commerce.FLASH_SALE_ALLOCATION_SQL),
    (commerce.order_id_assignment, commerce.ORDER_ID_ASSIGNMENT_SQL),
    (commerce.order_ingest, commerce.ORDER_INGEST_SQL),
    (commerce.flash_sale_order_flow, commerce.FLASH_SALE_ORDER_FLOW_SQL),
    (commerce.voucher_split, commerce.VOUCHER_SPLIT_SQL),
    (commerce.voucher_settlement, commerce.VOUCHER_SETTLEMENT_SQL),
    (catalog.catalog_apply_changes, catalog.CATALOG_APPLY_CHANGES_SQL),
    (catalog.catalog_history, catalog.CATALOG_HISTORY_SQL),
    (catalog.catalog_active, catalog.CATALOG_ACTIVE_SQL),
    (catalog.catalog_pages, catalog.CATALOG_PAGES_SQL),
    (catalog.catalog_split, catalog.CATALOG_SPLIT_SQL),
    (catalog.catalog_soft_delete, catalog.CATALOG_SOFT_DELETE_SQL),
    (text.post_lines, text.POST_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (cache.oversized_keys, cache.OVERSIZED_KEYS_SQL),
    (cache.pack_buckets, cache.PACK_BUCKETS_SQL),
    (cache.cache_rebuild, cache.CACHE_REBUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


BUCKETED = [
    (catalog.catalog_history, catalog.CATALOG_HISTORY_SQL),
    (commerce.flash_sale_allocation, commerce.FLASH_SALE_ALLOCATION_SQL),
    (commerce.order_id_assignment, commerce.ORDER_ID_ASSIGNMENT_SQL),
    (commerce.order_ingest, commerce.ORDER_INGEST_SQL),
    (catalog.catalog_pages, catalog.CATALOG_PAGES_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", BUCKETED, ids=[c[0].__name__ for c in BUCKETED])
def test_many_buckets_give_the_same_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir, rows_per_bucket=30), odd_dir, sql)


def _sequential_allocation(attempts, sales):
    """Replays attempts one at a time, as the sale service does."""
    sold = {}
    buyers = set()
    out = {}
    for seq, ts, user, voucher in sorted(attempts, key=lambda a: (a[1], a[0])):
        sale = sales.get(voucher)
        if sale is None:
            out[seq] = "unknown_voucher"
            continue
        stock, begin, end = sale
        if begin is not None and ts < begin:
            out[seq] = "not_started"
        elif end is not None and ts > end:
            out[seq] = "ended"
        elif sold.get(voucher, 0) >= (stock or 0):
            out[seq] = "sold_out"
        elif (voucher, user) in buyers:
            out[seq] = "duplicate"
        else:
            buyers.add((voucher, user))
            sold[voucher] = sold.get(voucher, 0) + 1
            out[seq] = "accepted"
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_allocation_equals_sequential_replay(spark, request, which):
    tables = request.getfixturevalue(which)
    attempts = {(r.seq, r.ts, r.user_id, r.voucher_id)
                for r in spark.read.parquet(f"{tables}/order_attempts.parquet").collect()}
    sales = {r.id: (r.stock, r.begin_time, r.end_time)
             for r in spark.read.parquet(f"{tables}/vouchers.parquet").where("type = 1").collect()}
    want = _sequential_allocation(attempts, sales)
    got = {r.seq: r.outcome for r in commerce.flash_sale_allocation(spark, tables).collect()}
    assert got == want


def test_allocation_fixture(spark):
    # Made-up attempts: stock 2, users u1, u1, u2, u3, u1 in this order.
    from pyspark.sql import functions as F

    from tideflow.operators.commerce import allocate

    attempts = spark.createDataFrame(
        [(1, 1, 10), (2, 1, 10), (3, 2, 10), (4, 3, 10), (5, 1, 10)], "seq long, user_id long, voucher_id long"
    ).withColumn("ts", F.timestamp_seconds(F.col("seq") + 100))
    sales = spark.createDataFrame([(10, 2)], "voucher_id long, stock int").select(
        "voucher_id", "stock", F.timestamp_seconds(F.lit(0)).alias("begin_time"),
        F.timestamp_seconds(F.lit(10_000)).alias("end_time"))
    got = {r.seq: r.outcome for r in allocate(attempts, sales).collect()}
    assert got == {1: "accepted", 2: "duplicate", 3: "accepted", 4: "sold_out", 5: "sold_out"}


def test_item_cache_round_trip(spark, odd_dir):
    items, stock = catalog.catalog_cache_rows(spark, odd_dir)
    original = spark.read.parquet(f"{odd_dir}/item_catalog.parquet")
    assert spark_rows(items) == spark_rows(original.select(*items.columns))
    assert spark_rows(stock) == spark_rows(original.select(*stock.columns))


def test_soft_delete_reaches_the_change_log(spark, odd_dir):
    rows = catalog.soft_delete_log_rows(spark, odd_dir)
    deleted = catalog.catalog_soft_delete(spark, odd_dir).where("deleted").count()
    assert rows.count() == deleted
    assert rows.where("op <> 'update' OR after.status <> 3").count() == 0
    top = spark.read.parquet(f"{odd_dir}/item_changes.parquet").agg({"seq": "max"}).first()[0]
    assert rows.agg({"seq": "min"}).first()[0] > top


def test_the_change_log_gives_soft_deleted_items_status_3(spark, odd_dir, tmp_path):
    log = str(tmp_path / "item_changes")
    spark.read.parquet(f"{odd_dir}/item_changes.parquet").write.parquet(log)
    catalog.append_soft_deletes(spark, odd_dir, log)
    items = spark.read.parquet(f"{odd_dir}/item_catalog.parquet")
    after = apply_changes(items, spark.read.parquet(log)).select("id", "status")
    deleted = catalog.catalog_soft_delete(spark, odd_dir).where("deleted").select("id")
    assert deleted.count() > 0
    assert after.join(deleted, "id").where("status = 3").count() == deleted.count()


def test_java_token_rule(spark):
    from tideflow.functions.tokens import split_drop_trailing
    from pyspark.sql import functions as F

    cases = {"": [""], "   ": [], " a": ["", "a"], "a  b ": ["a", "", "b"], "a\tb": ["a\tb"], "x": ["x"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", split_drop_trailing(F.col("line"), " ").alias("t")).collect()}
    assert got == cases


def test_order_tables_and_replay(spark, odd_dir, tmp_path):
    import shutil

    paths = commerce.flash_sale_order_tables(spark, odd_dir, str(tmp_path / "out"))
    from tideflow.sources.tables import read_latest

    orders = read_latest(spark, paths["voucher_orders"])
    before = spark.read.parquet(f"{odd_dir}/voucher_orders.parquet").count()
    stored = commerce.order_ingest(spark, odd_dir).count()
    assert orders.count() == before + stored
    # Replay against a copy of the tables whose order table already holds the new orders.
    copy = tmp_path / "tables"
    copy.mkdir()
    for name in ("order_attempts", "vouchers"):
        shutil.copy(f"{odd_dir}/{name}.parquet", copy / f"{name}.parquet")
    orders.write.parquet(str(copy / "voucher_orders.parquet"))
    assert commerce.order_ingest(spark, str(copy)).count() == 0


def test_open_versions_are_the_catalog_after_all_changes(spark, odd_dir):
    versions = catalog.catalog_history(spark, odd_dir)
    today = catalog.applied_changes(spark, odd_dir)
    assert spark_rows(versions.where("valid_to is null").select(*today.columns)) == spark_rows(today)


def test_rebuilt_cache_has_each_member_of_a_key_once(spark, odd_dir):
    entries = cache.cache_rebuild(spark, odd_dir)
    assert entries.groupBy("key", "member").count().where("count > 1").count() == 0
