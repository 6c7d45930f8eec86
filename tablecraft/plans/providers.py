"""Provider network: cleaning, link standardisation and per-provider affiliation profiles.

A link (affiliation) joins a provider and an affiliate within a state. It is *in effect* at ``as_of`` when
``eff_date < as_of < term_date``, both strict. Profiles count each provider's links in both roles in one pass: the
links are unioned once as (state, id, role) rows and folded by a single grouped aggregate of conditional counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.rules import indicator
from tablecraft.functions.text import blank_to_null, lower_with_sentinels, normalized
from tablecraft.operators import aggregates, joins
from tablecraft.operators.aggregates import count_if, distinct_size
from tablecraft.sources.tables import load

AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)
# Link types reported as their own columns in type profiles.
REPORTED_TYPES = ["SERVICE", "GROUP", "NETWORK", "DIRECT"]
PROVIDER_COLUMNS = ["state", "prov_id", "entity_id", "prov_type", "status", "fullname", "npi", "sex"]
ROLE_COLUMNS = ["prov_active_count", "prov_active_types", "payflag_active", "prov_all_types", "payflag_all",
                "aff_active_count", "aff_active_types", "aff_all_types"]
TYPE_COLUMNS = [c for t in REPORTED_TYPES for c in (f"active_{t.lower()}_count", f"{t.lower()}_count")]


def in_effect(as_of: dt.datetime = AS_OF) -> Column:
    at = F.lit(as_of).cast("timestamp")
    return (F.col("eff_date") < at) & (at < F.col("term_date"))


def clean_providers(providers: DataFrame) -> DataFrame:
    """Status lower-cased with the texts 'null' as NULL (other values keep their spaces); empty or blank names,
    NPIs and sexes as NULL."""
    return providers.select(
        "state", "prov_id", "entity_id", "prov_type", lower_with_sentinels("status", ["null"]).alias("status"),
        *[blank_to_null(c).alias(c) for c in ("fullname", "npi", "sex")])


def standardize_links(links: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct links with a type, the type upper-cased and trimmed, and a 0/1 in-effect flag."""
    return (links.distinct().filter(F.col("affil_type").isNotNull())
            .select("state", "affiliation_id", "prov_id", "affiliate_id", normalized("affil_type").alias("affil_type"),
                    "payflag", "eff_date", "term_date", indicator(in_effect(as_of)).alias("active")))


def _roles(links: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each distinct link twice: once under its provider id (role p) and once under its affiliate id (role a)."""
    d = links.distinct().select("state", "prov_id", "affiliate_id", "affiliation_id", "affil_type", "payflag",
                                in_effect(as_of).alias("_active"))
    cols = ["state", "affiliation_id", "affil_type", "payflag", "_active"]
    return (d.select(F.col("prov_id").alias("id"), F.lit("p").alias("_role"), *cols)
            .unionByName(d.select(F.col("affiliate_id").alias("id"), F.lit("a").alias("_role"), *cols)))


def role_counts(links: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per (state, id): active links, distinct types and pay flags in the provider role, and active links and
    distinct types in the affiliate role. A count is NULL when the id has no link (or, for active counts, no link
    in effect) in that role."""
    r = _roles(links, as_of)
    typ = F.upper("affil_type")
    prov, aff = F.col("_role") == "p", F.col("_role") == "a"
    act = F.coalesce(F.col("_active"), F.lit(False))

    def when_any(cond: Column, value: Column) -> Column:
        return aggregates.null_unless_any(cond, value)

    # Link types and pay flags are short lists, so distinct counts are sizes of small sets (no row copies).
    return r.groupBy("state", "id").agg(
        when_any(prov & act, count_if(prov & act & F.col("affiliation_id").isNotNull())).alias("prov_active_count"),
        when_any(prov & act, distinct_size(typ, where=prov & act)).alias("prov_active_types"),
        when_any(prov & act, distinct_size("payflag", where=prov & act)).alias("payflag_active"),
        when_any(prov, distinct_size(typ, where=prov)).alias("prov_all_types"),
        when_any(prov, distinct_size("payflag", where=prov)).alias("payflag_all"),
        when_any(aff & act, count_if(aff & act & F.col("affiliation_id").isNotNull())).alias("aff_active_count"),
        when_any(aff & act, distinct_size(typ, where=aff & act)).alias("aff_active_types"),
        when_any(aff, distinct_size(typ, where=aff)).alias("aff_all_types"))


def type_counts(links: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per (state, id) of typed links: active and total links of each reported type over both roles (a self-link
    counts twice); types outside the reported ones are ignored and missing counts are 0."""
    r = _roles(links.filter(F.col("affil_type").isNotNull()), as_of)
    typ = normalized("affil_type")
    act = F.coalesce(F.col("_active"), F.lit(False))
    aggs = []
    for t in REPORTED_TYPES:
        aggs += [count_if((typ == t) & act).alias(f"active_{t.lower()}_count"),
                 count_if(typ == t).alias(f"{t.lower()}_count")]
    return r.groupBy("state", "id").agg(*aggs)


def affiliation_profile(providers: DataFrame, links: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Cleaned providers with their role and type profiles; providers never linked still appear."""
    base = clean_providers(providers).select("state", "prov_id", "status")
    roles = role_counts(links, as_of).withColumnRenamed("id", "prov_id")
    types = type_counts(links, as_of).withColumnRenamed("id", "prov_id")
    out = base.join(roles, ["state", "prov_id"], "left").join(types, ["state", "prov_id"], "left")
    return out.select("state", "prov_id", "status", *ROLE_COLUMNS,
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in TYPE_COLUMNS])


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise when a key occurs twice (one aggregate; only the first clash reaches the driver)."""
    clash = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if clash is not None:
        raise ValueError(f"key {keys} is not unique: {clash.asDict()}")


def link_roles(links: DataFrame, providers: DataFrame) -> DataFrame:
    """Each distinct link with the provider types of both its ends (NULL when an end is not a provider of the
    state) and whether they are equal."""
    d = links.distinct()
    typed = joins.join_roles(d, providers.select("state", "prov_id", "prov_type"), ["state", "prov_id"],
                             {"p_": ["state", "prov_id"], "a_": ["state", "affiliate_id"]}, {"prov_type": "type"})
    return typed.select("state", "affiliation_id", "prov_id", "affiliate_id", "eff_date",
                        F.col("p_type").alias("provider_type"), F.col("a_type").alias("affiliate_type"),
                        (F.col("p_type") == F.col("a_type")).alias("same_type"))


def link_edges(links: DataFrame) -> DataFrame:
    return aggregates.unordered_pair_counts(links.distinct(), ["state"], "prov_id", "affiliate_id")


def name_like(providers: DataFrame, prefix_pattern: str = "Ka%", excluded_pattern: str = "%zel%") -> DataFrame:
    name = F.col("fullname")
    return providers.filter(name.like(prefix_pattern) & ~name.like(excluded_pattern)).select(
        "state", "prov_id", "fullname")


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder

def _save(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace the table at ``path``, or write a new one where no path is given."""
    from tablecraft.plans.claims import save_table
    from tablecraft.session import work_path
    return save_table(df, path or work_path(spark, name))


def run_clean_providers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return _save(spark, clean_providers(load(spark, data_dir, "providers")), "clean-providers", path)


def run_standardize_affiliations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return _save(spark, standardize_links(load(spark, data_dir, "affiliations")), "standard-affiliations", path)


def run_provider_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return role_counts(load(spark, data_dir, "affiliations"))


def run_provider_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_counts(load(spark, data_dir, "affiliations"))


def run_provider_affiliation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = affiliation_profile(load(spark, data_dir, "providers"), load(spark, data_dir, "affiliations"))
    saved = _save(spark, profile, "affiliation-profile")
    assert_unique(saved, ["state", "prov_id"])
    return saved


def run_affiliation_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_roles(load(spark, data_dir, "affiliations"), load(spark, data_dir, "providers"))


def run_affiliation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_edges(load(spark, data_dir, "affiliations"))


def run_providers_name_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_like(load(spark, data_dir, "providers"))


_EFFECT = "(eff_date < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND TIMESTAMPTZ '2024-07-01 00:00:00+00' < term_date)"

CLEAN_PROVIDERS_SQL = """
SELECT state, prov_id, entity_id, prov_type,
  CASE WHEN lower(status) = 'null' THEN NULL ELSE lower(status) END AS status,
  CASE WHEN length(trim(fullname, ' ')) > 0 THEN fullname END AS fullname,
  CASE WHEN length(trim(npi, ' ')) > 0 THEN npi END AS npi,
  CASE WHEN length(trim(sex, ' ')) > 0 THEN sex END AS sex
FROM providers
"""

STANDARDIZE_SQL = f"""
SELECT state, affiliation_id, prov_id, affiliate_id, upper(trim(affil_type, ' ')) AS affil_type, payflag,
       eff_date, term_date, CASE WHEN coalesce({_EFFECT}, false) THEN 1 ELSE 0 END AS active
FROM (SELECT DISTINCT * FROM affiliations) WHERE affil_type IS NOT NULL
"""



def _roles_sql(where: str = "TRUE") -> str:
    """Distinct links unioned under their provider id (role p) and affiliate id (role a)."""
    act = f"coalesce({_EFFECT}, false)"
    return f"""
WITH d AS (SELECT DISTINCT * FROM affiliations WHERE {where}),
r AS (SELECT state, prov_id AS id, 'p' AS role, affiliation_id, affil_type, payflag, {act} AS act FROM d
      UNION ALL
      SELECT state, affiliate_id, 'a', affiliation_id, affil_type, payflag, {act} FROM d)
"""


_ROLES_SQL = _roles_sql()

ROLE_COUNTS_SQL = _ROLES_SQL + """
SELECT state, id,
  CASE WHEN bool_or(role = 'p' AND act) THEN count(*) FILTER (WHERE role = 'p' AND act AND affiliation_id IS NOT NULL)
  END AS prov_active_count,
  CASE WHEN bool_or(role = 'p' AND act) THEN count(DISTINCT upper(affil_type)) FILTER (WHERE role = 'p' AND act)
  END AS prov_active_types,
  CASE WHEN bool_or(role = 'p' AND act) THEN count(DISTINCT payflag) FILTER (WHERE role = 'p' AND act)
  END AS payflag_active,
  CASE WHEN bool_or(role = 'p') THEN count(DISTINCT upper(affil_type)) FILTER (WHERE role = 'p') END
    AS prov_all_types,
  CASE WHEN bool_or(role = 'p') THEN count(DISTINCT payflag) FILTER (WHERE role = 'p') END AS payflag_all,
  CASE WHEN bool_or(role = 'a' AND act) THEN count(*) FILTER (WHERE role = 'a' AND act AND affiliation_id IS NOT NULL)
  END AS aff_active_count,
  CASE WHEN bool_or(role = 'a' AND act) THEN count(DISTINCT upper(affil_type)) FILTER (WHERE role = 'a' AND act)
  END AS aff_active_types,
  CASE WHEN bool_or(role = 'a') THEN count(DISTINCT upper(affil_type)) FILTER (WHERE role = 'a') END
    AS aff_all_types
FROM r GROUP BY state, id
"""

TYPE_COUNTS_SQL = _roles_sql("affil_type IS NOT NULL") + "SELECT state, id, " + ", ".join(
    f"count(*) FILTER (WHERE upper(trim(affil_type, ' ')) = '{t}' AND act) AS active_{t.lower()}_count, "
    f"count(*) FILTER (WHERE upper(trim(affil_type, ' ')) = '{t}') AS {t.lower()}_count" for t in REPORTED_TYPES) + \
    " FROM r GROUP BY state, id"

PROFILE_SQL = f"""
WITH c AS ({CLEAN_PROVIDERS_SQL}), rc AS ({ROLE_COUNTS_SQL}), tc AS ({TYPE_COUNTS_SQL})
SELECT c.state, c.prov_id, c.status, {", ".join("rc." + x for x in ROLE_COLUMNS)},
       {", ".join(f"coalesce(tc.{x}, 0) AS {x}" for x in TYPE_COLUMNS)}
FROM c LEFT JOIN rc ON rc.state = c.state AND rc.id = c.prov_id LEFT JOIN tc ON tc.state = c.state AND tc.id = c.prov_id
"""

AFFILIATION_ROLES_SQL = """
SELECT a.state, a.affiliation_id, a.prov_id, a.affiliate_id, a.eff_date, p.prov_type AS provider_type,
       f.prov_type AS affiliate_type, p.prov_type = f.prov_type AS same_type
FROM (SELECT DISTINCT * FROM affiliations) a
LEFT JOIN providers p ON p.state = a.state AND p.prov_id = a.prov_id
LEFT JOIN providers f ON f.state = a.state AND f.prov_id = a.affiliate_id
"""

AFFILIATION_EDGES_SQL = """
SELECT state, CASE WHEN prov_id > affiliate_id THEN affiliate_id ELSE prov_id END AS id_a,
       CASE WHEN prov_id > affiliate_id THEN prov_id ELSE affiliate_id END AS id_b, count(*) AS links
FROM (SELECT DISTINCT * FROM affiliations) GROUP BY 1, 2, 3
"""

NAME_LIKE_SQL = """
SELECT state, prov_id, fullname FROM providers WHERE fullname LIKE 'Ka%' AND NOT fullname LIKE '%zel%'
"""
