import re

from tablecraft.plans import transactions


def test_unified_layout_counts_and_signs(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        df = transactions.run_unify_transactions(spark, folder)
        assert df.columns == transactions.LAYOUT
        rows = df.collect()
        shop_rows = [r for r in rows if r.source_system == "SHOPWEB"]
        import duckdb
        con = duckdb.connect()
        n_shop = con.execute(f"""
            SELECT count(*) FROM (SELECT DISTINCT * FROM '{folder}/order_items.parquet') i
            JOIN (SELECT DISTINCT * FROM '{folder}/shop_orders.parquet' WHERE order_status IS NOT NULL) o
              ON i.order_item_order_id = o.order_id""").fetchone()[0]
        assert len(shop_rows) == n_shop
        assert len({r.trans_id for r in rows}) == len(rows)
        for r in shop_rows:
            if r.status_code in transactions.CREDIT_STATUSES and r.amount is not None:
                assert r.amount <= 0 and r.db_cr == "CR"
        # Every line has the catalog's name of its product, and none where the catalog has no name.
        names = dict(con.execute(f"SELECT p_partkey, p_name FROM '{folder}/part.parquet'").fetchall())
        assert all(r.product_name == names.get(r.product_id) for r in rows)
        n_store = con.execute(f"""
            SELECT count(*) FROM (SELECT DISTINCT * FROM '{folder}/lineitem.parquet')
            WHERE l_orderkey IN (SELECT o_orderkey FROM '{folder}/orders.parquet')""").fetchall()[0][0]
        assert len(rows) - len(shop_rows) == n_store


def test_lines_are_shuffled_by_product_order_and_seller_only(spark, small_dir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = transactions.run_unify_transactions(spark, small_dir)
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

    def depth(line):
        return re.search(r"[A-Za-z*]", line).start()

    [scan] = [i for i, line in enumerate(plan) if "FileScan" in line and "l_shipdate" in line]
    above, at = [], depth(plan[scan])
    for line in reversed(plan[:scan]):
        if depth(line) < at:
            above.append(line)
            at = depth(line)
    assert len([line for line in above if "Exchange" in line]) == 3


def test_both_feeds_by_hand(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    nation = table("n_nationkey int, n_name string, n_regionkey int", (1, "PERU", 7), (2, "CHAD", 8))
    region = table("r_regionkey int, r_name string", (7, "AMERICA"), (8, "AFRICA"))
    # The customer, the part and the order are repeated: transactions must not be.
    customer = table("c_custkey int, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
                     *[(5, "Ann", 1, 10.5, "BUILDING")] * 2)
    supplier = table("s_suppkey int, s_name string, s_nationkey int, s_acctbal double", (3, "Mill", 2, 1.0))
    part = table("p_partkey int, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
                 *[(9, "red ring", "B1", "SMALL", 20, 4.0)] * 2)
    orders = table("o_orderkey int, o_custkey int, o_orderdate string, o_orderpriority string",
                   *[(70, 5, "2024-03-01 00:00:00", "2-HIGH")] * 2)
    lines = table("l_orderkey int, l_partkey int, l_suppkey int, l_linenumber int, l_quantity double, "
                  "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
                  "l_shipdate string", (70, 9, 3, 1, 2.0, 10.0, 0.1, 0.05, "R", "F", "2024-03-04"))
    shop_orders = table("order_id bigint, order_date string, order_customer_id bigint, order_status string",
                        (1, "2024-01-02 00:00:00.0", 5, " complete"), (2, None, None, "CANCELED"), (3, None, 5, None))
    items = table("order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
                  "order_item_quantity int, order_item_subtotal float, order_item_price float",
                  (11, 1, 9, 3, None, 5.0), (12, 2, 404, 1, 6.0, 6.0), (13, 3, 9, 1, 5.0, 5.0), (14, 99, 9, 1, 5.0, 5.0))
    snapshots = table("consno bigint, serial_num int, archive_date string, mop string, chargoff_dt string, "
                      "acct_type string, balance double", (5, 1, "2024-01-01", "8", "2023-12-01", "R", 2.0),
                      (5, 1, "2024-02-01", "1", None, "R", 3.0))

    feed = transactions.shop_feed(shop_orders, items).unionByName(transactions.store_feed(orders, lines))
    found = transactions.enrich(
        feed, transactions.accounts(customer, nation, region, snapshots, shop_orders, orders),
        transactions.products(part, items), transactions.sellers(supplier, nation, region))
    rows = {r.trans_id.split("-")[0]: {k: str(v) for k, v in r.asDict().items()} for r in found.collect()}
    assert found.count() == 3 and set(rows) == {"S11", "S12", "P70"}

    def check(trans_id, **expected):
        assert {k: rows[trans_id][k] for k in expected} == expected

    check("S11", amount="15.00", db_cr="DR", status_group="done", account_name="Ann", account_segment_code="BU",
          account_nation="PERU", account_region="AMERICA", account_since="2024-01-02", account_standing="current",
          credit_balance="3.00", charged_off_on="2023-12-01", product_name="red ring", product_size_class="medium",
          price_gap="1.00", usual_price="5.00", seller_name="None", is_domestic="None", feed_key="SHOPWEB-202401")
    check("S12", amount="-6.00", db_cr="CR", account_name="None", product_name="None", usual_price="6.00",
          trans_date="None", status_group="stopped")
    # 10.00 less 10% is 9.00; 5% tax on it is 0.45; returned, so negative.
    check("P70", amount="-9.45", discount_amount="1.00", tax_amount="0.45", unit_price="5.00", db_cr="CR",
          status_code="RETURNED", priority_code="HIGH", priority_rank="2", days_to_ship="3", seller_nation="CHAD",
          seller_region="AFRICA", is_domestic="0", account_id="5")
