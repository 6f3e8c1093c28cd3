"""Flash-sale jobs: allocation, order ids, order storage, the whole flow and the voucher split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.time import utc_month_text
from tideflow.operators import commerce
from tideflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, time_bucket
from tideflow.operators.tables import split_records
from tideflow.session import new_run_dir
from tideflow.sources.tables import distinct_rows, read_latest, read_table, write_next_version


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, tables_dir, "order_attempts").select("seq", "ts", "user_id", "voucher_id"))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.flash_sales(read_table(spark, tables_dir, "vouchers"))


def _time_bucket(spark: SparkSession, tables_dir: str, rows_per_bucket: int):
    """Bucket bounds on attempt time and seq, from the raw log once; every derived set of attempts shares them."""
    return time_bucket(read_table(spark, tables_dir, "order_attempts"), "ts", rows_per_bucket, ties="seq")


def _labelled(spark: SparkSession, tables_dir: str, rows_per_bucket: int, bucket=None) -> DataFrame:
    if bucket is None:
        bucket = _time_bucket(spark, tables_dir, rows_per_bucket)
    return commerce.allocate(_attempts(spark, tables_dir), _sales(spark, tables_dir), rows_per_bucket=rows_per_bucket,
                             bucket=bucket)


def flash_sale_allocation(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every purchase attempt labelled: unknown_voucher, not_started, ended, sold_out, duplicate or accepted."""
    return _labelled(spark, tables_dir, rows_per_bucket).select("seq", "voucher_id", "user_id", "outcome")


ALLOCATION_CTE_SQL = """attempts AS (SELECT DISTINCT * FROM order_attempts),
sales AS (SELECT id, stock, begin_time, end_time FROM vouchers WHERE type = 1),
checked AS (
  SELECT a.seq, a.ts, a.user_id, a.voucher_id, s.stock,
         CASE WHEN s.id IS NULL THEN 'unknown_voucher' WHEN a.ts < s.begin_time THEN 'not_started'
              WHEN a.ts > s.end_time THEN 'ended' END AS pre
  FROM attempts a LEFT JOIN sales s ON s.id = a.voucher_id),
eligible AS (
  SELECT *, row_number() OVER (PARTITION BY voucher_id, user_id ORDER BY ts, seq) = 1 AS first
  FROM checked WHERE pre IS NULL),
counted AS (
  SELECT *, coalesce(sum(CASE WHEN first THEN 1 ELSE 0 END) OVER (
    PARTITION BY voucher_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS q
  FROM eligible),
labelled AS (
  SELECT seq, ts, voucher_id, user_id, pre AS outcome FROM checked WHERE pre IS NOT NULL
  UNION ALL
  SELECT seq, ts, voucher_id, user_id,
         CASE WHEN q >= coalesce(stock, 0) THEN 'sold_out' WHEN first THEN 'accepted' ELSE 'duplicate' END
  FROM counted)"""

FLASH_SALE_ALLOCATION_SQL = f"WITH {ALLOCATION_CTE_SQL}\nSELECT seq, voucher_id, user_id, outcome FROM labelled"


def _with_ids(spark: SparkSession, tables_dir: str, rows_per_bucket: int, bucket=None) -> DataFrame:
    if bucket is None:
        bucket = _time_bucket(spark, tables_dir, rows_per_bucket)
    accepted = _labelled(spark, tables_dir, rows_per_bucket, bucket).where(F.col("outcome") == "accepted")
    return commerce.assign_order_ids(accepted, rows_per_bucket, bucket)


def order_id_assignment(spark: SparkSession, tables_dir: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A 64-bit order id for every accepted attempt: time in the high bits, the day's counter low."""
    return _with_ids(spark, tables_dir, rows_per_bucket).select("seq", "order_id")


_IDS_CTE_SQL = ALLOCATION_CTE_SQL + """,
with_ids AS (
  SELECT *, (epoch_us(ts) // 1000000 - 1672531200) * 4294967296
            + row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY ts, seq) AS order_id
  FROM labelled WHERE outcome = 'accepted')"""

ORDER_ID_ASSIGNMENT_SQL = f"WITH {_IDS_CTE_SQL}\nSELECT seq, order_id FROM with_ids"


def _stored(spark: SparkSession, tables_dir: str, rows_per_bucket: int, labelled: DataFrame | None = None,
            bucket=None) -> DataFrame:
    """New orders; ``labelled`` may give attempts labelled before, with the ``bucket`` they were labelled by."""
    if labelled is None:
        bucket = _time_bucket(spark, tables_dir, rows_per_bucket)
        labelled = _labelled(spark, tables_dir, rows_per_bucket, bucket)
    messages = commerce.assign_order_ids(labelled.where(F.col("outcome") == "accepted"), rows_per_bucket, bucket)
    existing = read_table(spark, tables_dir, "voucher_orders")
    return commerce.store_orders(messages, existing, _sales(spark, tables_dir), rows_per_bucket, bucket)


def _sale_steps(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> tuple[DataFrame, DataFrame]:
    """Labelled attempts and the orders stored from them, each written once and read back."""
    root = new_run_dir(spark, "flash_sale")
    bucket = _time_bucket(spark, tables_dir, rows_per_bucket)
    write_next_version(_labelled(spark, tables_dir, rows_per_bucket, bucket), f"{root}/labelled")
    labelled = read_latest(spark, f"{root}/labelled")
    write_next_version(_stored(spark, tables_dir, rows_per_bucket, labelled, bucket), f"{root}/stored")
    return labelled, read_latest(spark, f"{root}/stored")


def order_ingest(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Orders stored from the accepted attempts: once per user and voucher, while stock lasts.

    Writes the order table with them and the sale table with the stock left, and returns them as stored.
    """
    return _order_tables(spark, tables_dir, new_run_dir(spark, "order_ingest"), rows_per_bucket)[1]


STORED_CTE_SQL = _IDS_CTE_SQL + """,
fresh AS (
  SELECT * FROM with_ids w
  WHERE NOT EXISTS (SELECT 1 FROM voucher_orders o WHERE o.user_id = w.user_id AND o.voucher_id = w.voucher_id)),
ranked AS (SELECT f.*, row_number() OVER (PARTITION BY f.voucher_id ORDER BY f.ts, f.seq) AS n, s.stock
           FROM fresh f LEFT JOIN sales s ON s.id = f.voucher_id),
stored AS (SELECT order_id, user_id, voucher_id, 1 AS status, 1 AS pay_type, ts AS create_time
           FROM ranked WHERE n <= coalesce(stock, 0))"""

ORDER_INGEST_SQL = f"WITH {STORED_CTE_SQL}\nSELECT * FROM stored"


def orders_after_sale(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Stored orders together with those that the flash sale adds: voucher_id, user_id, create_time."""
    columns = ["voucher_id", "user_id", "create_time"]
    new = _sale_steps(spark, tables_dir, rows_per_bucket)[1].select(*columns)
    return read_table(spark, tables_dir, "voucher_orders").select(*columns).unionByName(new)


def flash_sale_order_flow(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per flash-sale voucher: stock before, attempts, accepted, stored and stock after.

    Writes every attempt's outcome, the order table and the sale table with the stock left.
    """
    return _order_tables(spark, tables_dir, new_run_dir(spark, "flash_sale_flow"), rows_per_bucket)[2]


def _sale_report(sales: DataFrame, labelled: DataFrame, stored: DataFrame) -> DataFrame:
    per_voucher = labelled.groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"))
    stored = stored.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("stored"))
    out = sales.join(per_voucher, "voucher_id", "left").join(stored, "voucher_id", "left")
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return out.select(
        "voucher_id", F.col("stock").alias("stock_before"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("long").alias("accepted"),
        stored_n.alias("stored"), (F.col("stock") - stored_n).cast("int").alias("stock_after"))


FLASH_SALE_ORDER_FLOW_SQL = f"""WITH {STORED_CTE_SQL}
SELECT s.id AS voucher_id, s.stock AS stock_before,
       (SELECT count(*) FROM labelled l WHERE l.voucher_id = s.id) AS attempts,
       (SELECT count(*) FROM labelled l WHERE l.voucher_id = s.id AND l.outcome = 'accepted') AS accepted,
       (SELECT count(*) FROM stored o WHERE o.voucher_id = s.id) AS stored,
       CAST(s.stock - (SELECT count(*) FROM stored o WHERE o.voucher_id = s.id) AS INTEGER) AS stock_after
FROM sales s"""

# Order states whose money counts as paid (2 paid, 3 redeemed, 5 refunding, 6 refunded), redeemed and refunded.
SETTLED_STATES = {"paid_cents": (2, 3, 5, 6), "redeemed_cents": (3,), "refunded_cents": (6,)}

VOUCHER_COLUMNS = ["id", "shop_id", "title", "sub_title", "rules", "pay_value", "actual_value", "type", "status",
                   "create_time", "update_time"]
SALE_COLUMNS = ["stock", "begin_time", "end_time", "create_time", "update_time"]


def voucher_split_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write the voucher table and the flash-sale table; returns their folders."""
    vouchers = read_table(spark, tables_dir, "vouchers")
    root = out_dir or new_run_dir(spark, "voucher_split")
    return split_records(vouchers, "id", VOUCHER_COLUMNS, SALE_COLUMNS, f"{root}/vouchers", f"{root}/sales",
                         child_filter=F.col("type") == 1, child_key="voucher_id")


def voucher_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flash-sale table written by the split, read back."""
    _, sales = voucher_split_tables(spark, tables_dir)
    return read_latest(spark, sales)


VOUCHER_SPLIT_SQL = """SELECT id AS voucher_id, stock, begin_time, end_time, create_time, update_time
FROM vouchers WHERE type = 1"""


def flash_sale_order_tables(spark: SparkSession, tables_dir: str, out_dir: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> dict[str, str]:
    """Write the outcome of a whole flash sale as new table versions under ``out_dir``.

    ``outcomes`` holds every attempt's label, ``voucher_orders`` the stored
    orders followed by the new ones, ``sales`` each flash-sale voucher with its
    remaining stock. Running this again against the written order table stores
    nothing new, because every (user, voucher) stored once is skipped.
    """
    return _order_tables(spark, tables_dir, out_dir, rows_per_bucket)[0]


def _order_tables(spark: SparkSession, tables_dir: str, out_dir: str, rows_per_bucket: int) -> tuple[dict[str, str], DataFrame, DataFrame]:
    """The folders of the tables written, the new orders and the report per voucher."""
    orders = read_table(spark, tables_dir, "voucher_orders")
    labelled, stored = _sale_steps(spark, tables_dir, rows_per_bucket)
    new_rows = stored.select(
        F.col("order_id").alias("id"), "user_id", "voucher_id", F.col("pay_type").cast("int").alias("pay_type"),
        F.col("status").cast("int").alias("status"), "create_time",
        *[F.lit(None).cast("timestamp").alias(c) for c in ("pay_time", "use_time", "refund_time")],
        F.col("create_time").alias("update_time"))
    write_next_version(_sale_report(_sales(spark, tables_dir), labelled, stored), f"{out_dir}/report")
    flow = read_latest(spark, f"{out_dir}/report")
    paths = {name: f"{out_dir}/{name}" for name in ("outcomes", "voucher_orders", "sales")}
    write_next_version(labelled.select("seq", "voucher_id", "user_id", "outcome"), paths["outcomes"])
    write_next_version(orders.unionByName(new_rows.select(*orders.columns)), paths["voucher_orders"])
    write_next_version(flow.select("voucher_id", F.col("stock_after").alias("stock")), paths["sales"])
    return paths, stored, flow


def voucher_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and month: orders, and the cents paid, redeemed and refunded.

    Orders of vouchers that are unknown or have no shop count for shop null.
    """
    vouchers = read_table(spark, tables_dir, "vouchers").select(F.col("id").alias("voucher_id"), "shop_id", "pay_value")
    orders = read_table(spark, tables_dir, "voucher_orders").select("voucher_id", "status", utc_month_text(F.col("create_time")).alias("month"))
    # Orders are summed up by voucher first, so a voucher with many orders is few rows in the join.
    sums = orders.groupBy("voucher_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("status").isin(*states)).alias(name) for name, states in SETTLED_STATES.items()])
    sums = sums.join(vouchers, "voucher_id", "left").groupBy("shop_id", "month")
    cents = [F.coalesce(F.sum(F.col(name) * F.col("pay_value")), F.lit(0)).cast("long").alias(name) for name in SETTLED_STATES]
    return sums.agg(F.sum("orders").alias("orders"), *cents)


VOUCHER_SETTLEMENT_SQL = """SELECT v.shop_id, strftime(o.create_time, '%Y%m') AS month, count(*) AS orders,
       CAST(coalesce(sum(v.pay_value) FILTER (o.status IN (2, 3, 5, 6)), 0) AS BIGINT) AS paid_cents,
       CAST(coalesce(sum(v.pay_value) FILTER (o.status = 3), 0) AS BIGINT) AS redeemed_cents,
       CAST(coalesce(sum(v.pay_value) FILTER (o.status = 6), 0) AS BIGINT) AS refunded_cents
FROM voucher_orders o LEFT JOIN vouchers v ON v.id = o.voucher_id GROUP BY 1, 2"""
