"""The securities master: securities checked against issuers, countries and currencies, and card accounts looked up by
keys that the two sides write differently. Both read tables that hold records of several types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import blank_to_null, normalized, splice_key
from tablecraft.operators.joins import join_normalized
from tablecraft.operators.pairs import check_references
from tablecraft.plans.curation import write_curated
from tablecraft.session import work_path
from tablecraft.sources.tables import load

COUNTRIES = {"country_incorporation": "incorporated_in", "country_issue": "issued_in"}
CURRENCIES = {"currency_traded": "traded_in", "currency_settlement": "settled_in"}
SECURITY_COLUMNS = ["record_id", "asset_class", "cusip", "ticker", "industry_code", "issue_date"]
#: What account systems know of a card.
CARD_FACTS = ["account_status", "status_date", "card_expiry", "member_since", "card_issued"]


def of_type(records: DataFrame, record_type: str) -> DataFrame:
    return records.where(F.col("record_type") == record_type)


def curate_securities(records: DataFrame) -> DataFrame:
    """Every security with the names of its issuer, countries and currencies, its ``status`` (good or rejected) and the
    ``reasons`` for a rejection, one for each code that is missing or unknown.

    Codes are compared in upper case and without the spaces around them.
    """
    code = lambda c: blank_to_null(normalized(c)).alias(c)
    securities = of_type(records, "securities").select(*SECURITY_COLUMNS, "issuer_id", *map(code, [*COUNTRIES, *CURRENCIES]))
    issuers = of_type(records, "issuers").select("record_id", F.coalesce(blank_to_null("short_name"), "long_name").alias("name"))
    countries = of_type(records, "countries").select(code("country_code"), "country_name")
    currencies = of_type(records, "currencies").select(code("currency_code"), "currency_name")
    checks = [("issuer_id", issuers, ["issuer_id"], ["record_id"], {"name": "issuer"})]
    checks += [(c, countries, [c], ["country_code"], {"country_name": name}) for c, name in COUNTRIES.items()]
    checks += [(c, currencies, [c], ["currency_code"], {"currency_name": name}) for c, name in CURRENCIES.items()]
    return check_references(securities, checks).select(
        *SECURITY_COLUMNS, "issuer", *COUNTRIES.values(), *CURRENCIES.values(), "status", "reasons")


def known_cards(records: DataFrame) -> DataFrame:
    """One row per card (``card_13``) with what the account systems know of it; of each fact, the system with the smallest
    priority that knows it is believed."""
    known = lambda c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("priority"))).alias(c)
    return of_type(records, "card_profiles").groupBy(F.trim("card_13").alias("card_13")).agg(*map(known, CARD_FACTS))


def card_accounts(records: DataFrame) -> DataFrame:
    """Every card transaction with what the account systems know of its card.

    Transactions carry 15 digits, of which the 12th and the last don't name the card; the systems leave those out.
    """
    found = join_normalized(of_type(records, "card_transactions").select("record_id", "reference_no", "card_15"),
                            known_cards(records), splice_key(F.trim("card_15"), [(1, 11), (13, 14)]), F.col("card_13"), "left")
    return found.select("record_id", "reference_no", "card_13", *CARD_FACTS)


def run_curate_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write good and rejected securities apart and return both."""
    curated, path = curate_securities(load(spark, data_dir, "security_records")), work_path(spark, "securities")
    write_curated(curated, path)
    return spark.read.schema(curated.schema).parquet(path).select(*curated.columns)


def run_card_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_accounts(load(spark, data_dir, "transaction_records"))


CURATE_SECURITIES_SQL = """
WITH r AS (SELECT *, nullif(upper(trim(country_incorporation, ' ')), '') AS a, nullif(upper(trim(country_issue, ' ')), '') AS b,
             nullif(upper(trim(currency_traded, ' ')), '') AS c, nullif(upper(trim(currency_settlement, ' ')), '') AS d
           FROM security_records WHERE record_type = 'securities'),
i AS (SELECT record_id AS k, CASE WHEN trim(short_name, ' ') <> '' THEN short_name ELSE long_name END AS name FROM security_records
      WHERE record_type = 'issuers'),
n AS (SELECT country_code AS k, any_value(country_name) AS name FROM security_records WHERE record_type = 'countries' GROUP BY 1),
m AS (SELECT currency_code AS k, any_value(currency_name) AS name FROM security_records WHERE record_type = 'currencies' GROUP BY 1),
f AS (SELECT r.*, i.name AS issuer, n1.name AS incorporated_in, n2.name AS issued_in, m1.name AS traded_in, m2.name AS settled_in,
        list_filter([CASE WHEN i.k IS NULL THEN 'issuer_id' END, CASE WHEN n1.k IS NULL THEN 'country_incorporation' END,
          CASE WHEN n2.k IS NULL THEN 'country_issue' END, CASE WHEN m1.k IS NULL THEN 'currency_traded' END,
          CASE WHEN m2.k IS NULL THEN 'currency_settlement' END], lambda x: x IS NOT NULL) AS reasons
      FROM r LEFT JOIN i ON issuer_id = i.k LEFT JOIN n AS n1 ON a = n1.k LEFT JOIN n AS n2 ON b = n2.k
      LEFT JOIN m AS m1 ON c = m1.k LEFT JOIN m AS m2 ON d = m2.k)
SELECT record_id, asset_class, cusip, ticker, industry_code, issue_date, issuer, incorporated_in, issued_in, traded_in,
       settled_in, CASE WHEN len(reasons) = 0 THEN 'good' ELSE 'rejected' END AS status, reasons
FROM f
"""

CARD_ACCOUNTS_SQL = """
WITH p AS (SELECT trim(card_13, ' ') AS card_13,
             arg_min(account_status, priority) FILTER (account_status IS NOT NULL) AS account_status,
             arg_min(status_date, priority) FILTER (status_date IS NOT NULL) AS status_date,
             arg_min(card_expiry, priority) FILTER (card_expiry IS NOT NULL) AS card_expiry,
             arg_min(member_since, priority) FILTER (member_since IS NOT NULL) AS member_since,
             arg_min(card_issued, priority) FILTER (card_issued IS NOT NULL) AS card_issued
           FROM transaction_records WHERE record_type = 'card_profiles' GROUP BY 1)
SELECT record_id, reference_no, p.*
FROM transaction_records AS t LEFT JOIN p
  ON substr(trim(card_15, ' '), 1, 11) || substr(trim(card_15, ' '), 13, 2) = p.card_13
WHERE t.record_type = 'card_transactions'
"""
