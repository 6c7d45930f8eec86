"""Checks and groups over the provider network: identifier audits and providers tied together by affiliations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import npi
from tablecraft.operators.graph import connected_components
from tablecraft.plans.providers import AS_OF, in_effect
from tablecraft.sources.tables import load


def audit_identifiers(providers: DataFrame) -> DataFrame:
    """Every enrolment with its trimmed ``npi``, whether that is missing, malformed, valid or has a bad check digit, the
    check digit it should have, and whether another enrolment of the provider has a different one (``conflict``)."""
    npi.register(providers.sparkSession)
    # A provider has one enrolment per state at most, so these groups are small.
    enrolments = Window.partitionBy("prov_id")
    given = F.when(F.col("npi") != "", F.col("npi"))
    rows = providers.select("state", "prov_id", F.trim("npi").alias("npi"))
    differs = given.isNotNull() & (F.min(given).over(enrolments) != F.max(given).over(enrolments))
    checked = rows.withColumn("conflict", F.coalesce(differs, F.lit(False))).withColumn(
        "checked", F.call_function("check_npi", F.struct("npi")))
    return checked.select("state", "prov_id", "npi", "checked.*", "conflict")


def provider_groups(links: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every provider of a state with a link in effect, the smallest provider id that a chain of such links leads to, and
    how many ``providers`` that group has."""
    end = lambda c: F.struct("state", F.col(c).alias("prov_id"))
    ties = links.where(in_effect(as_of)).select(end("prov_id").alias("a"), end("affiliate_id").alias("b"))
    found = connected_components(ties, keep_lone=True).select("id.*", F.col("component_id.prov_id").alias("group_id"))
    sizes = found.groupBy("state", "group_id").agg(F.count("*").alias("providers"))
    return found.join(sizes, ["state", "group_id"]).select("state", "prov_id", "group_id", "providers")


def run_provider_npi_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_identifiers(load(spark, data_dir, "providers"))


def run_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_groups(load(spark, data_dir, "affiliations"))


NPI_AUDIT_SQL = """
WITH p AS (SELECT state, prov_id, trim(npi, ' ') AS npi FROM providers),
c AS (SELECT *, CASE WHEN regexp_full_match(npi, '[0-9]{10}') THEN CAST((10 - (24 + list_sum(list_transform(range(1, 10),
    lambda i: CASE WHEN i % 2 = 0 THEN CAST(substr(npi, i, 1) AS INT)
              ELSE 2 * CAST(substr(npi, i, 1) AS INT) - CASE WHEN substr(npi, i, 1) > '4' THEN 9 ELSE 0 END END))) % 10) % 10
    AS INT) END AS expected FROM p)
SELECT state, prov_id, npi,
  CASE WHEN coalesce(npi, '') = '' THEN 'missing' WHEN expected IS NULL THEN 'malformed'
       WHEN substr(npi, 10, 1) = CAST(expected AS VARCHAR) THEN 'valid' ELSE 'bad_check_digit' END AS npi_status,
  expected AS expected_digit,
  EXISTS (SELECT 1 FROM p AS o WHERE o.prov_id = c.prov_id AND o.npi <> c.npi AND o.npi <> '' AND c.npi <> '') AS conflict
FROM c
"""

PROVIDER_GROUPS_SQL = """
WITH RECURSIVE ties AS (
  SELECT state, prov_id AS a, affiliate_id AS b FROM affiliations
  WHERE eff_date < TIMESTAMP '2024-07-01' AND TIMESTAMP '2024-07-01' < term_date),
both_ways AS (SELECT state, a, b FROM ties UNION SELECT state, b, a FROM ties),
reached AS (
  SELECT DISTINCT state, a AS prov_id, a AS other FROM both_ways
  UNION SELECT r.state, r.prov_id, t.b FROM reached AS r JOIN both_ways AS t ON r.state = t.state AND r.other = t.a)
SELECT state, prov_id, min(other) AS group_id, count(DISTINCT other) AS providers FROM reached GROUP BY state, prov_id
"""
