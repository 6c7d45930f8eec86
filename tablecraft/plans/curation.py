"""Curating records against reference tables, and entity co-occurrence pairs.

``curate_lines`` checks every order line against its part (instrument), supplier (issuer) and order (trade
header), enriches the lines that pass with names from each reference (and the supplier's nation), and keeps the
rejects with their reasons in a separate output, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import joins
from tablecraft.operators.pairs import check_references, typed_pairs
from tablecraft.plans.claims import latest_lines
from tablecraft.sources.tables import load

LINE_COLUMNS = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"]


def curate_lines(lines: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame,
                 orders: DataFrame) -> DataFrame:
    """Every line with ``status``, ``reasons`` and the reference attributes (NULL where a reference is missing)."""
    issuers = supplier.join(nation, supplier["s_nationkey"] == nation["n_nationkey"],
                            "left").select("s_suppkey", "s_name", "n_name")
    checks = [
        ("unknown_part", part, ["l_partkey"], ["p_partkey"], {"p_name": "part_name", "p_type": "part_type"}),
        ("unknown_supplier", issuers, ["l_suppkey"], ["s_suppkey"], {"s_name": "supplier_name",
                                                                     "n_name": "supplier_nation"}),
        ("unknown_order", orders, ["l_orderkey"], ["o_orderkey"], {"o_orderdate": "order_date"}),
    ]
    return check_references(lines.select(*LINE_COLUMNS), checks).select(
        *LINE_COLUMNS, "status", "reasons", "part_name", "part_type", "supplier_name", "supplier_nation",
        "order_date")


def write_curated(curated: DataFrame, path: str) -> tuple[str, str]:
    """Write the good rows (enriched) and the rejects (with reasons) in one pass, partitioned by status, so they
    land in separate folders ``status=good`` and ``status=rejected``; returns those two paths."""
    curated.write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=good", f"{path}/status=rejected"


def run_curate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablecraft.session import work_path
    t = {n: load(spark, data_dir, n) for n in ("lineitem", "part", "supplier", "nation", "orders")}
    curated = curate_lines(t["lineitem"], t["part"], t["supplier"], t["nation"], t["orders"])
    base = work_path(spark, "curated-lines")
    write_curated(curated, base)
    schema = curated.schema
    return spark.read.schema(schema).parquet(base).select(*curated.columns)


def claim_entity_pairs(lines: DataFrame) -> DataFrame:
    """Member, physician and place of service of each latest claim line as value-ordered pairs, with the first and
    last service date each pair was seen."""
    latest = latest_lines(lines, ["member_id", "physician_id", "place_of_service", "service_date"])
    return typed_pairs(latest, [("member_id", "member"), ("physician_id", "physician"),
                                ("place_of_service", "place")], "service_date")


def run_entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_entity_pairs(load(spark, data_dir, "claim_lines"))


CURATE_SQL = """
WITH p AS (SELECT p_partkey, any_value(p_name) AS part_name, any_value(p_type) AS part_type FROM part GROUP BY 1),
s AS (SELECT s_suppkey, any_value(s_name) AS supplier_name, any_value(n_name) AS supplier_nation
      FROM supplier LEFT JOIN nation ON s_nationkey = n_nationkey GROUP BY 1),
o AS (SELECT o_orderkey, any_value(o_orderdate) AS order_date FROM orders GROUP BY 1)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice,
  CASE WHEN p.p_partkey IS NULL OR s.s_suppkey IS NULL OR o.o_orderkey IS NULL THEN 'rejected' ELSE 'good' END
    AS status,
  list_filter([CASE WHEN p.p_partkey IS NULL THEN 'unknown_part' END,
               CASE WHEN s.s_suppkey IS NULL THEN 'unknown_supplier' END,
               CASE WHEN o.o_orderkey IS NULL THEN 'unknown_order' END], lambda x: x IS NOT NULL) AS reasons,
  part_name, part_type, supplier_name, supplier_nation, order_date
FROM lineitem LEFT JOIN p ON l_partkey = p.p_partkey LEFT JOIN s ON l_suppkey = s.s_suppkey
LEFT JOIN o ON l_orderkey = o.o_orderkey
"""

ENTITY_PAIRS_SQL = """
WITH l AS (SELECT * FROM claim_lines
           QUALIFY row_number() OVER (PARTITION BY claim_id, line_seq ORDER BY updated_at DESC) = 1),
p AS (SELECT CAST(member_id AS VARCHAR) AS v1, 'member' AS t1, CAST(physician_id AS VARCHAR) AS v2,
             'physician' AS t2, service_date AS tm FROM l
      UNION ALL SELECT CAST(physician_id AS VARCHAR), 'physician', place_of_service, 'place', service_date FROM l
      UNION ALL SELECT CAST(member_id AS VARCHAR), 'member', place_of_service, 'place', service_date FROM l)
SELECT CASE WHEN v1 > v2 THEN v2 ELSE v1 END AS value_a, CASE WHEN v1 > v2 THEN t2 ELSE t1 END AS type_a,
       CASE WHEN v1 > v2 THEN v1 ELSE v2 END AS value_b, CASE WHEN v1 > v2 THEN t1 ELSE t2 END AS type_b,
       min(tm) AS first_seen, max(tm) AS last_seen, count(*) AS rows
FROM p WHERE v1 IS NOT NULL AND v2 IS NOT NULL GROUP BY 1, 2, 3, 4
"""
