"""Consumer and corporate card transactions, enriched from their lookups and put into one layout of fifty columns.

The two feeds differ in what they carry: the consumer feed names the card, and countries and currencies by number; the
corporate feed names the account behind the card, and the rest of a transaction lies in a second record. Each feed first
gets what only it needs. What both need (merchants, countries, currencies) is joined once, after the union. Every
lookup is reduced to one row per key, so that a repeated key never multiplies transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.rules import recode
from tablecraft.functions.text import blank_to_null, composite_key, normalized, splice_key
from tablecraft.plans.securities import CARD_FACTS, known_cards, of_type
from tablecraft.sources.tables import load

#: Systems whose consumer transactions count; others are trials.
CONSUMER_SYSTEMS = ["ALDER", "BIRCH", "CEDAR", "DOGWD"]
#: Type codes of consumer transactions that take back an earlier one.
REVERSALS = ["0410C", "0410P"]
#: Partner type whose corporate products are billed elsewhere.
EXTERNAL_PARTNER = "002"
#: The option of a corporate transaction that is billed to the individual card.
INDIVIDUAL = "I"
#: Entry code of a corporate transaction to debit or credit.
ENTRY_SIDES = {"001": "DR", "002": "CR", "003": "DR", "004": "CR"}

LAYOUT = [
    "record_id", "feed", "reference_no", "source_system", "client_id", "base_account_id", "card_11", "card_13", "card_15",
    "country_code", "country_name", "product_id", "partner_type", "processing_date", "transaction_date", "bill_date",
    "billed_amount", "billed_currency", "billed_usd", "submitted_amount", "submitted_currency",
    "merchant_no", "merchant_sic", "merchant_mcc", "seller_mcc",
    "type_code", "subtype_code", "category_code", "db_cr", "finance_category", "source_code", "source_type", "plan_type",
    "logic_model", "batch_no", "sub_batch", "sequence_no", "film_no", "market_code",
    *CARD_FACTS, "device_card_no", "logo_group", "plan_group", "config_id", "list_index", "spend_flag",
]
_NUMBERS = {"record_id": "bigint", "base_account_id": "bigint", "sequence_no": "bigint", "billed_amount": "decimal(18,2)",
            "billed_usd": "decimal(18,2)", "submitted_amount": "decimal(18,2)"}
# Filled from the lookups that both feeds share.
_SHARED = ["country_code", "country_name", "merchant_sic", "merchant_mcc", "seller_mcc"]
_TO_RESOLVE = ["country_no", "billed_currency_no", "submitted_currency_no"]


def _clean(c: str) -> Column:
    """Text without the spaces around it, NULL if nothing is left."""
    return blank_to_null(F.trim(c))


def _lookup(records: DataFrame, record_type: str, keys: list[str], attributes: dict[str, str]) -> DataFrame:
    """One row per key with ``attributes`` (column to new name); of a repeated key, the record with the smallest id."""
    first = F.min_by(F.struct(*[F.col(c).alias(n) for c, n in attributes.items()]), "record_id").alias("_first")
    key = [(_clean(k) if dict(records.dtypes)[k] == "string" else F.col(k)).alias(k) for k in keys]
    return of_type(records, record_type).groupBy(*key).agg(first).select(*keys, "_first.*")


def _to_layout(feed: DataFrame, name: str) -> DataFrame:
    """The feed's own columns, trimmed and typed, with NULL for those it doesn't have."""
    columns = []
    for c in [c for c in LAYOUT if c not in _SHARED] + _TO_RESOLVE:
        value = F.lit(name) if c == "feed" else F.lit(None) if c not in feed.columns else F.col(c) if c in _NUMBERS else _clean(c)
        columns.append(value.cast(_NUMBERS.get(c, "string")).alias(c))
    return feed.select(*columns)


def consumer_feed(records: DataFrame) -> DataFrame:
    """Spending on consumer cards, with what the account systems know of the card. Reversals have negative amounts."""
    own = ["record_id", "reference_no", "card_15", "country_no", "product_id", "processing_date", "transaction_date",
           "billed_amount", "billed_currency_no", "submitted_amount", "submitted_currency_no", "merchant_no", "type_code",
           "batch_no", "market_code", "bill_date", "device_card_no", "logo_group", "plan_group", "source_system",
           "spend_flag", "film_no", "config_id", "list_index"]
    spending = F.coalesce(normalized("spend_flag") != "NS", F.lit(True))
    found = of_type(records, "card_transactions").where(F.trim("source_system").isin(CONSUMER_SYSTEMS) & spending).select(*own)
    reversal = F.coalesce(F.trim("type_code").isin(REVERSALS), F.lit(False))
    found = found.withColumns({
        "card_11": F.substring(F.trim("card_15"), 1, 11), "card_13": splice_key(F.trim("card_15"), [(1, 11), (13, 14)]),
        "billed_amount": F.when(reversal, -F.col("billed_amount")).otherwise(F.col("billed_amount")),
        "db_cr": F.when(reversal, "CR").otherwise("DR")})
    return _to_layout(found.join(known_cards(records), "card_13", "left"), "consumer")


def corporate_feed(records: DataFrame) -> DataFrame:
    """Transactions billed to the individual corporate card, of products that aren't billed by an external partner.

    ``category_code`` joins the codes that classify a transaction; without a full set it is the system and the type.
    """
    own = ["record_id", "reference_no", "client_id", "batch_no", "sequence_no", "base_account_id", "processing_date",
           "transaction_date", "billed_amount", "billed_currency", "submitted_amount", "submitted_currency", "billed_usd",
           "merchant_no", "type_code", "source_code", "market_code", "bill_cycle_id", "sub_batch", "logic_model"]
    same = lambda *names: {n: n for n in names}
    products = _lookup(records, "card_products", ["product_id"], same("partner_type", "source_system")).where(
        F.trim("partner_type") != EXTERNAL_PARTNER)
    details = _lookup(records, "corp_details", ["client_id", "batch_no", "sequence_no"],
                      same("entry_code", "subtype_code", "finance_category", "source_type", "plan_type", "device_card_no"))
    accounts = _lookup(records, "corp_accounts", ["base_account_id"], same("card_15", *CARD_FACTS))
    prefixes = _lookup(records, "card_prefixes", ["prefix"], same("country_no"))
    cycles = _lookup(records, "bill_cycles", ["bill_cycle_id"], same("bill_date"))
    found = (of_type(records, "corp_transactions").where(F.trim("option_code") == INDIVIDUAL)
             .select(*[_clean(c).alias(c) if c in ("client_id", "batch_no") else c for c in own], _clean("product_id").alias("product_id"))
             .join(products, "product_id").join(details, ["client_id", "batch_no", "sequence_no"], "left")
             .join(accounts, "base_account_id", "left").join(cycles, "bill_cycle_id", "left")
             .withColumn("prefix", F.substring(F.trim("card_15"), 1, 6)).join(prefixes, "prefix", "left"))
    codes = ["source_type", "source_code", "entry_code", "subtype_code", "finance_category", "type_code"]
    return _to_layout(found.withColumns({
        "card_11": F.substring(F.trim("card_15"), 1, 11), "card_13": splice_key(F.trim("card_15"), [(1, 11), (13, 14)]),
        "db_cr": recode(F.trim("entry_code"), ENTRY_SIDES),
        "category_code": composite_key([_clean(c) for c in codes], "", fallback=F.concat_ws("", _clean("source_system"), _clean("type_code")))}),
        "corporate")


def unify_card_feeds(transactions: DataFrame, references: DataFrame) -> DataFrame:
    """Both feeds of ``transactions`` in the common layout, with merchants and the countries and currencies of
    ``references``. Unknown keys leave their columns NULL."""
    merchants = _lookup(transactions, "merchants", ["merchant_no"], {
        c: c for c in ("merchant_sic", "merchant_mcc", "seller_mcc")})
    countries = _lookup(references, "countries", ["country_no"], {"country_code": "country_code", "country_name": "country_name"})
    both = (consumer_feed(transactions).unionByName(corporate_feed(transactions))
            .join(merchants, "merchant_no", "left").join(countries, "country_no", "left"))
    for role in ("billed", "submitted"):
        currencies = _lookup(references, "currencies", ["currency_no"], {"currency_code": "_code"})
        both = (both.join(currencies.withColumnRenamed("currency_no", f"{role}_currency_no"), f"{role}_currency_no", "left")
                .withColumn(f"{role}_currency", F.coalesce(f"{role}_currency", "_code")).drop("_code"))
    return both.select(*LAYOUT)


def run_unify_card_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_card_feeds(load(spark, data_dir, "transaction_records"), load(spark, data_dir, "security_records"))


UNIFY_CARD_FEEDS_SQL = """
WITH t AS (SELECT * FROM transaction_records),
card AS (SELECT trim(card_13) AS k, arg_min(account_status, priority) FILTER (account_status IS NOT NULL) AS account_status,
    arg_min(status_date, priority) FILTER (status_date IS NOT NULL) AS status_date,
    arg_min(card_expiry, priority) FILTER (card_expiry IS NOT NULL) AS card_expiry,
    arg_min(member_since, priority) FILTER (member_since IS NOT NULL) AS member_since,
    arg_min(card_issued, priority) FILTER (card_issued IS NOT NULL) AS card_issued
  FROM t WHERE record_type = 'card_profiles' GROUP BY 1),
money AS (SELECT currency_no, currency_code FROM security_records WHERE record_type = 'currencies'),
consumer AS (
  SELECT t.* REPLACE (CASE WHEN trim(type_code) IN ('0410C', '0410P') THEN -billed_amount ELSE billed_amount END AS billed_amount,
      b.currency_code AS billed_currency, s.currency_code AS submitted_currency, card.account_status AS account_status,
      card.status_date AS status_date, card.card_expiry AS card_expiry, card.member_since AS member_since,
      card.card_issued AS card_issued, NULL AS billed_usd, NULL AS base_account_id, NULL AS sequence_no, NULL AS partner_type),
    'consumer' AS feed, CASE WHEN trim(type_code) IN ('0410C', '0410P') THEN 'CR' ELSE 'DR' END AS db_cr, NULL AS category_code
  FROM t LEFT JOIN card ON substr(trim(card_15), 1, 11) || substr(trim(card_15), 13, 2) = k
    LEFT JOIN money b ON trim(t.billed_currency_no) = b.currency_no LEFT JOIN money s ON trim(t.submitted_currency_no) = s.currency_no
  WHERE record_type = 'card_transactions' AND trim(source_system) IN ('ALDER', 'BIRCH', 'CEDAR', 'DOGWD')
    AND upper(trim(coalesce(spend_flag, ''))) <> 'NS'),
corporate AS (
  SELECT t.* REPLACE (p.partner_type AS partner_type, p.source_system AS source_system, d.subtype_code AS subtype_code,
      d.finance_category AS finance_category, d.source_type AS source_type, d.plan_type AS plan_type,
      d.device_card_no AS device_card_no, a.card_15 AS card_15, a.account_status AS account_status, a.status_date AS status_date,
      a.card_expiry AS card_expiry, a.member_since AS member_since, a.card_issued AS card_issued, c.bill_date AS bill_date,
      x.country_no AS country_no),
    'corporate' AS feed, CASE WHEN d.entry_code IN ('001', '003') THEN 'DR' WHEN d.entry_code IN ('002', '004') THEN 'CR' END AS db_cr,
    coalesce(nullif(trim(d.source_type), '') || nullif(trim(t.source_code), '') || nullif(trim(d.entry_code), '')
      || nullif(trim(d.subtype_code), '') || nullif(trim(d.finance_category), '') || nullif(trim(t.type_code), ''),
      concat(trim(p.source_system), trim(t.type_code))) AS category_code
  FROM t JOIN t p ON p.record_type = 'card_products' AND trim(p.product_id) = trim(t.product_id) AND trim(p.partner_type) <> '002'
    LEFT JOIN t d ON d.record_type = 'corp_details' AND (trim(d.client_id), trim(d.batch_no), d.sequence_no)
      = (trim(t.client_id), trim(t.batch_no), t.sequence_no)
    LEFT JOIN t a ON a.record_type = 'corp_accounts' AND a.base_account_id = t.base_account_id
    LEFT JOIN t c ON c.record_type = 'bill_cycles' AND c.bill_cycle_id = t.bill_cycle_id
    LEFT JOIN t x ON x.record_type = 'card_prefixes' AND trim(x.prefix) = substr(trim(a.card_15), 1, 6)
  WHERE t.record_type = 'corp_transactions' AND trim(t.option_code) = 'I'),
u AS (SELECT * FROM consumer UNION ALL BY NAME SELECT * FROM corporate)
SELECT u.record_id, feed, %s
FROM u LEFT JOIN t m ON m.record_type = 'merchants' AND trim(m.merchant_no) = trim(u.merchant_no)
  LEFT JOIN security_records n ON n.record_type = 'countries' AND n.country_no = trim(u.country_no)
""" % ", ".join(
    {"card_11": "substr(trim(u.card_15), 1, 11)", "card_13": "substr(trim(u.card_15), 1, 11) || substr(trim(u.card_15), 13, 2)",
     "country_code": "n.country_code", "country_name": "n.country_name", "merchant_sic": "m.merchant_sic",
     "merchant_mcc": "m.merchant_mcc", "seller_mcc": "m.seller_mcc"}.get(
        c, f"CAST(u.{c} AS {_NUMBERS[c]})" if c in _NUMBERS else f"nullif(trim(u.{c}), '')") + f" AS {c}" for c in LAYOUT[2:])
