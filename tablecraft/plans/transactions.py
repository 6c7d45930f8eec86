"""Two unlike transaction feeds, enriched and mapped onto one layout.

The web shop books item lines under orders with a text date and a status; stores book purchase lines with discounts,
taxes, a seller and a return flag. Each feed keeps its own filters, keys and signs. What is known about an account, a
product or a seller is first gathered from its lookup tables into one row per key, so that the transactions, by far
the largest table, are joined once for each of the three and a key that a lookup table repeats never multiplies them.
Accounts are looked up for the orders, which are fewer than their lines, and products for the lines while these are
still narrow, so that the lines cross the network twice: by product and by order.
Returned, cancelled and fraudulent lines are credits with negative amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.rules import indicator, label_ranges, recode
from tablecraft.functions.text import normalized
from tablecraft.operators import joins
from tablecraft.operators.pairs import first_available
from tablecraft.plans import shop
from tablecraft.sources.tables import load

# Order statuses whose amounts are credits (negated).
CREDIT_STATUSES = ["CANCELED", "SUSPECTED_FRAUD"]
# Status to status group; the last three are the states of a store's line.
STATUS_GROUPS = {"COMPLETE": "done", "CLOSED": "done", "PENDING": "open", "PENDING_PAYMENT": "open",
                 "PAYMENT_REVIEW": "open", "ON_HOLD": "open", "PROCESSING": "open", "CANCELED": "stopped",
                 "SUSPECTED_FRAUD": "stopped", "SHIPPED": "done", "ORDERED": "open", "RETURNED": "stopped"}
# A store's line status to status.
LINE_STATUSES = {"F": "SHIPPED", "O": "ORDERED"}
# Source system of each feed.
SOURCE_CODES = {"shop": "SHOPWEB", "stores": "STORES"}
# Market segment to segment code.
SEGMENT_CODES = {"AUTOMOBILE": "AU", "BUILDING": "BU", "FURNITURE": "FU", "HOUSEHOLD": "HH", "MACHINERY": "MA"}
# Manner of payment to the account's standing.
STANDINGS = {"1": "current", "2": "late", "3": "late", "4": "late", "5": "late", "6": "late", "7": "charged off",
             "8": "charged off", "9": "charged off"}
# Product sizes, from and to.
SIZE_CLASSES = [(0, 15, "small"), (16, 35, "medium"), (36, 2**31 - 1, "large")]

#: A task holds its store lines in hash tables and sorted, over 1 KB for each line in all.
LINES_PER_TASK = 250_000

LAYOUT = [
    "trans_id", "source_system", "feed_key", "channel", "order_ref", "line_no",
    "account_id", "account_name", "account_segment", "account_segment_code", "account_balance", "account_nation",
    "account_region", "account_since", "account_standing", "credit_type", "credit_balance", "credit_as_of",
    "charged_off_on",
    "product_id", "product_name", "product_brand", "product_type", "product_size", "product_size_class", "list_price",
    "usual_price",
    "seller_id", "seller_name", "seller_balance", "seller_nation", "seller_region", "is_domestic",
    "quantity", "unit_price", "price_gap", "gross_amount", "discount_amount", "tax_amount", "amount", "db_cr",
    "status_code", "status_group", "priority_code", "priority_rank",
    "trans_date", "trans_ts", "trans_month", "shipped_date", "days_to_ship",
]


def _money(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(18,2)")


def look_up(table: DataFrame, column: str, by_key: DataFrame) -> DataFrame:
    """``table`` with the attributes that ``by_key`` has for the key in ``column``; its first column is the key."""
    known = by_key.withColumnRenamed(by_key.columns[0], "_key")
    return joins.lookup(table, known, F.col(column).cast("bigint") == F.col("_key")).drop("_key")


def shop_feed(orders: DataFrame, items: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Item lines whose order is known and has a status. The shop grants no discounts, adds no taxes and has no
    sellers; a line without a subtotal is worth its price times its quantity. ``attributes`` are columns that were
    looked up for the orders or items before; the feed keeps them."""
    o = shop.unique_orders(orders.filter(F.col("order_status").isNotNull()))
    i = shop.items_by_order(items, "order_item_product_id", "order_item_quantity", "order_item_subtotal",
                            "order_item_price", *[c for c in attributes if c in items.columns])
    status = normalized("order_status")
    price, ordered = _money("order_item_price"), F.to_timestamp(F.substring("order_date", 1, 19))
    return i.join(o, i["order_item_order_id"] == o["order_id"]).select(
        F.concat(F.lit("S"), "order_item_id").alias("trans_id"), F.lit(SOURCE_CODES["shop"]).alias("source_system"),
        F.lit("web").alias("channel"), F.col("order_id").alias("order_ref"),
        F.col("order_item_id").alias("line_no"), F.col("order_customer_id").alias("account_id"),
        F.col("order_item_product_id").alias("product_id"), F.lit(None).cast("bigint").alias("seller_id"),
        F.col("order_item_quantity").cast("int").alias("quantity"), price.alias("unit_price"),
        F.coalesce(_money("order_item_subtotal"), _money(price * F.col("order_item_quantity"))).alias("gross_amount"),
        _money(F.lit(0)).alias("discount_amount"), _money(F.lit(0)).alias("tax_amount"),
        status.isin(*CREDIT_STATUSES).alias("is_credit"), status.alias("status_code"),
        F.lit(None).cast("string").alias("priority"), ordered.alias("trans_ts"),
        F.lit(None).cast("date").alias("shipped_date"), *attributes)


def store_feed(orders: DataFrame, lines: DataFrame, attributes: Sequence[str] = (),
               tasks: int | None = None) -> DataFrame:
    """Purchase lines whose order is known. Order and line number don't tell all lines apart, so the id also has a
    hash of the line; exact repeats are one line. ``attributes`` are columns that were looked up for the orders or lines
    before; the feed keeps them. Lines and orders are shared out to ``tasks`` tasks, or to as many as Spark chooses."""
    of_order = [c for c in attributes if c in orders.columns]
    of_line = [c for c in attributes if c in lines.columns]
    line = [c for c in lines.columns if c not in of_line]
    if tasks:
        lines, orders = lines.repartition(tasks, "l_orderkey"), orders.repartition(tasks, "o_orderkey")
    else:
        lines = lines.repartition("l_orderkey")
    lines = lines.distinct()
    # One row per order, should the order table repeat one.
    o = orders.groupBy("o_orderkey").agg(
        F.min(F.struct("o_orderdate", "o_custkey", "o_orderpriority", *of_order)).alias("o"))
    gross = _money("l_extendedprice")
    discount = _money(gross * F.col("l_discount").cast("decimal(6,4)"))
    returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    status = F.when(returned, "RETURNED").otherwise(recode(F.col("l_linestatus"), LINE_STATUSES))
    return lines.join(o, lines["l_orderkey"] == o["o_orderkey"]).select(
        F.concat_ws("-", F.concat(F.lit("P"), "l_orderkey"), "l_linenumber", F.hex(F.xxhash64(*line)))
        .alias("trans_id"), F.lit(SOURCE_CODES["stores"]).alias("source_system"), F.lit("store").alias("channel"),
        F.col("l_orderkey").cast("bigint").alias("order_ref"), F.col("l_linenumber").cast("bigint").alias("line_no"),
        F.col("o.o_custkey").cast("bigint").alias("account_id"), F.col("l_partkey").cast("bigint").alias("product_id"),
        F.col("l_suppkey").cast("bigint").alias("seller_id"), F.col("l_quantity").cast("int").alias("quantity"),
        _money(F.try_divide(F.col("l_extendedprice"), F.col("l_quantity"))).alias("unit_price"),
        gross.alias("gross_amount"), discount.alias("discount_amount"),
        _money((gross - discount) * F.col("l_tax").cast("decimal(6,4)")).alias("tax_amount"),
        returned.alias("is_credit"), status.alias("status_code"), F.col("o.o_orderpriority").alias("priority"),
        F.col("o.o_orderdate").cast("timestamp").alias("trans_ts"), F.to_date("l_shipdate").alias("shipped_date"),
        *[F.col(f"o.{c}") if c in of_order else F.col(c) for c in attributes])


def _one_per_key(table: DataFrame, key: str, name: str, attributes: dict[str, str]) -> DataFrame:
    """``table`` as a lookup by ``name``: of rows that repeat a key, the one with the smallest attributes."""
    row = F.min(F.struct(*[F.col(c).alias(n) for c, n in attributes.items()])).alias("row")
    return (table.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("bigint").alias(name)).agg(row)
            .select(name, "row.*"))


def _with_place(df: DataFrame, nation: DataFrame, region: DataFrame, role: str) -> DataFrame:
    """Replace ``nation_key`` by the names of the nation and its region, as ``<role>_nation`` and ``<role>_region``."""
    nations = _one_per_key(nation, "n_nationkey", "nation_key", {"n_name": f"{role}_nation", "n_regionkey": "region"})
    regions = _one_per_key(region, "r_regionkey", "region", {"r_name": f"{role}_region"})
    places = joins.lookup(nations, regions, "region").drop("region")
    return joins.lookup(df, places, "nation_key").drop("nation_key")


def accounts(customer: DataFrame, nation: DataFrame, region: DataFrame, snapshots: DataFrame, shop_orders: DataFrame,
             orders: DataFrame) -> DataFrame:
    """One row per account that any table knows: who holds it, its latest credit snapshot, its charge-off, and its
    first order, in the shop or else in a store."""
    holder = _with_place(_one_per_key(customer, "c_custkey", "account_id", {
        "c_name": "account_name", "c_mktsegment": "account_segment", "c_acctbal": "account_balance",
        "c_nationkey": "nation_key"}), nation, region, "account")
    latest = F.max(F.struct("archive_date", "serial_num", "mop", "acct_type", "balance")).alias("s")
    credit = (snapshots.groupBy(F.col("consno").alias("account_id"))
              .agg(latest, F.min("chargoff_dt").alias("charged_off_on"))
              .select("account_id", F.col("s.archive_date").alias("credit_as_of"), F.col("s.mop").alias("mop"),
                      F.col("s.acct_type").alias("credit_type"), _money("s.balance").alias("credit_balance"),
                      "charged_off_on"))
    in_shop = shop_orders.groupBy(F.col("order_customer_id").alias("account_id")).agg(
        F.to_date(F.substring(F.min("order_date"), 1, 10)).alias("first_in_shop"))
    in_store = orders.groupBy(F.col("o_custkey").cast("bigint").alias("account_id")).agg(
        F.to_date(F.min("o_orderdate")).alias("first_in_store"))
    known = joins.join_all([holder, credit, in_shop, in_store], ["account_id"], "full")
    return (known.withColumn("account_since", first_available(["first_in_shop", "first_in_store"]))
            .drop("first_in_shop", "first_in_store"))


def products(part: DataFrame, items: DataFrame) -> DataFrame:
    """One row per product of the catalog or the shop, with the mean price that the shop's lines paid for it."""
    catalog = _one_per_key(part, "p_partkey", "product_id", {
        "p_name": "product_name", "p_brand": "product_brand", "p_type": "product_type", "p_size": "product_size",
        "p_retailprice": "list_price"})
    paid = items.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        _money(F.avg(_money("order_item_price"))).alias("usual_price"))
    return joins.join_all([catalog, paid], ["product_id"], "full")


def sellers(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    return _with_place(_one_per_key(supplier, "s_suppkey", "seller_id", {
        "s_name": "seller_name", "s_acctbal": "seller_balance", "s_nationkey": "nation_key"}), nation, region, "seller")


def enrich(feed: DataFrame, by_account: DataFrame, by_product: DataFrame, by_seller: DataFrame) -> DataFrame:
    """Transactions of any feed in the common layout. A missing price or amount is taken from the list price. What the
    feed already holds of its accounts, products or sellers isn't looked up again."""
    e = feed
    for key, by_key in (("account_id", by_account), ("product_id", by_product), ("seller_id", by_seller)):
        if not set(by_key.columns) <= set(feed.columns):
            e = joins.lookup(e, by_key, key)
    e = e.withColumns({"list_price": _money("list_price"), "account_balance": _money("account_balance"),
                       "seller_balance": _money("seller_balance")})
    e = e.withColumn("unit_price", F.coalesce("unit_price", "list_price"))
    e = e.withColumn("gross_amount", F.coalesce("gross_amount", _money(F.col("unit_price") * F.col("quantity"))))
    due = _money(F.col("gross_amount") - F.col("discount_amount") + F.col("tax_amount"))
    month = F.date_format("trans_ts", "yyyyMM")
    return e.withColumns({
        "feed_key": F.concat_ws("-", "source_system", month),
        "account_segment_code": recode(F.col("account_segment"), SEGMENT_CODES),
        "account_standing": recode(F.col("mop"), STANDINGS),
        "product_size_class": label_ranges(F.col("product_size"), SIZE_CLASSES),
        "is_domestic": F.when(F.col("account_nation").isNotNull() & F.col("seller_nation").isNotNull(),
                              indicator(F.col("account_nation") == F.col("seller_nation"))),
        "price_gap": _money(F.col("unit_price") - F.col("list_price")),
        "amount": F.when(F.col("is_credit"), -due).otherwise(due),
        "db_cr": F.when(F.col("is_credit"), "CR").otherwise("DR"),
        "status_group": recode(F.col("status_code"), STATUS_GROUPS, "other"),
        # A priority reads like "2-HIGH".
        "priority_code": F.split_part("priority", F.lit("-"), F.lit(2)),
        "priority_rank": F.split_part("priority", F.lit("-"), F.lit(1)).try_cast("int"),
        "trans_date": F.to_date("trans_ts"),
        "trans_month": month,
        "days_to_ship": F.date_diff("shipped_date", "trans_ts"),
    }).select(*LAYOUT)


def run_unify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shop and store lines in the common layout."""
    names = ["customer", "nation", "region", "supplier", "part", "orders", "lineitem", "shop_orders", "order_items",
             "account_snapshots"]
    t = {name: load(spark, data_dir, name) for name in names}
    by_account = accounts(t["customer"], t["nation"], t["region"], t["account_snapshots"], t["shop_orders"],
                          t["orders"])
    by_product = products(t["part"], t["order_items"])
    attributes = [*by_account.columns[1:], *by_product.columns[1:]]
    tasks = max(spark.sparkContext.defaultParallelism, -(-t["lineitem"].count() // LINES_PER_TASK))
    feed = shop_feed(look_up(t["shop_orders"], "order_customer_id", by_account),
                     look_up(t["order_items"], "order_item_product_id", by_product), attributes).unionByName(
        store_feed(look_up(t["orders"], "o_custkey", by_account), look_up(t["lineitem"], "l_partkey", by_product),
                   attributes, tasks))
    return enrich(feed, by_account, by_product, sellers(t["supplier"], t["nation"], t["region"]))
