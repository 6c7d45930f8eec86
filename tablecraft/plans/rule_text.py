"""Readable text for every business rule at once.

A rule has clauses; a clause has conditions; a condition lists tokens (features, feature sets, models, model sets)
or compares a parametric code with values. The text of all rules is built with three ordered list aggregations
(per condition, per clause, per rule) instead of one cursor loop per rule.

Format:

* Clauses in clause order, separated by ``" OR "`` and a newline. Inside a clause, owning conditions first, then
  positive before negated, then by number; each condition is one line ending in a newline.
* A line starts with ``O/ `` (owning), ``W/ `` (positive) or ``N/ `` (negated); positive and negated lines take a
  leading ``& `` unless they open their clause.
* Token conditions list their tokens joined by commas, obsolete ones marked ``*``: type F lists features and
  feature sets, M models and model sets, MF all four, in that order and then by token.
* Parametric conditions (type P, never owning) read ``code  op  value`` for one value; ``code = a , b `` for an OR
  list; ``code a THRU b `` for a range (and the same shape for other operators); and ``code = `` followed by the
  values joined by the operator for three or more, an OR printing as a comma. Lists and ranges keep a trailing
  space, and a negated multi-value condition adds a blank line. Obsolete codes are marked ``*``.
* Revision levels other than 0, 1 and 2 give NULL; the result is the 1-based inclusive slice ``start..end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import load

# Token kinds in listing order, and the kinds each token condition type lists.
TOKEN_KINDS = ["feature", "feature_set", "model", "model_set"]
KINDS_BY_TYPE = {"F": ["feature", "feature_set"], "M": ["model", "model_set"], "MF": TOKEN_KINDS}
# Comparison operators printed with spaces around them; OR prints as a comma.
OPERATORS = ["<=", "<", ">=", ">", "!=", "=", "THRU", "OR"]
VALID_REVISIONS = [0, 1, 2]


def _kind_rank() -> F.Column:
    expr = None
    for i, k in enumerate(TOKEN_KINDS):
        expr = F.when(F.col("kind") == k, i) if expr is None else expr.when(F.col("kind") == k, i)
    return expr


def _allowed(cond_type: F.Column, kind: F.Column) -> F.Column:
    return (((cond_type == "F") & kind.isin(*KINDS_BY_TYPE["F"])) | ((cond_type == "M") & kind.isin(*KINDS_BY_TYPE["M"]))
            | ((cond_type == "MF") & kind.isin(*KINDS_BY_TYPE["MF"])))


def token_bodies(conditions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per token condition: its tokens in kind order then token order, joined by commas."""
    t = tokens.join(conditions.select("cond_id", "cond_type"), "cond_id").filter(
        _allowed(F.col("cond_type"), F.col("kind")))
    listed = t.groupBy("cond_id").agg(F.array_sort(F.collect_list(F.struct(
        _kind_rank().alias("rank"), F.col("token"), F.coalesce("obsolete", F.lit(False)).alias("obsolete")))).alias("ts"))
    return listed.select("cond_id", F.array_join(F.transform(
        "ts", lambda x: F.concat(F.when(x["obsolete"], F.lit("*")).otherwise(F.lit("")), x["token"])), ",")
        .alias("token_body"))


def param_bodies(conditions: DataFrame, params: DataFrame, values: DataFrame) -> DataFrame:
    """Per parametric condition: the code, operator and ordered values rendered as one text."""
    vals = values.groupBy("cond_id").agg(F.array_sort(F.collect_list(F.struct("value_order", "value"))).alias("vs"))
    p = (params.join(vals, "cond_id", "left").join(conditions.select("cond_id", "negated"), "cond_id")
         .withColumn("vs", F.transform(F.coalesce("vs", F.array().cast("array<struct<value_order:int,value:string>>")),
                                       lambda x: x["value"])))
    code = F.concat(F.when(F.coalesce("obsolete", F.lit(False)), F.lit("*")).otherwise(F.lit("")), F.col("code"))
    is_or = F.col("operator") == "OR"
    op_text = F.when(is_or, F.lit(" , ")).otherwise(F.concat(F.lit(" "), F.col("operator"), F.lit(" ")))
    n = F.size("vs")
    joined = F.call_function("array_join", F.col("vs"), op_text)
    body = (F.when(n == 1, F.concat(code, F.lit(" "), op_text, F.lit(" "), F.element_at("vs", 1)))
            .when((n == 2) & is_or, F.concat(code, F.lit(" = "), joined, F.lit(" ")))
            .when(n == 2, F.concat(code, F.lit(" "), joined, F.lit(" ")))
            .when(n >= 3, F.concat(code, F.lit(" = "), joined, F.lit(" ")))
            .otherwise(code))
    extra = F.when(F.col("negated") & (n >= 2), F.lit("\n")).otherwise(F.lit(""))
    per_param = p.select("cond_id", "code", F.concat(body, extra).alias("line_body"))
    return per_param.groupBy("cond_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("code", "line_body"))),
                                 lambda x: x["line_body"]), "\n").alias("param_body"))


def render_rules(rules: DataFrame, clauses: DataFrame, conditions: DataFrame, tokens: DataFrame, params: DataFrame,
                 values: DataFrame, rev_level: int | str, start: int = 1, end: int | None = None) -> DataFrame:
    """One row per rule: ``rule_id`` and ``rule_text`` (NULL for an unknown revision level).

    ``rev_level`` is the revision level of all rules, or the column of ``rules`` that holds it; a NULL there is level 0.

    ``start`` and ``end`` ask for a slice of the text, both counted from 1; without ``end`` it goes to the last
    character.
    """
    c = (conditions.join(token_bodies(conditions, tokens), "cond_id", "left")
         .join(param_bodies(conditions, params, values), "cond_id", "left"))
    owning = F.coalesce("owning", F.lit(False))
    negated = F.coalesce("negated", F.lit(False))
    body = (F.when(F.col("cond_type") == "P", F.col("param_body"))
            .otherwise(F.coalesce(F.col("token_body"), F.lit(""))))
    rendered = c.filter(~(owning & (F.col("cond_type") == "P"))).select(
        "clause_id", (~owning).alias("o"), negated.alias("n"), "cond_no", owning.alias("owning"),
        F.coalesce(body, F.lit("")).alias("body"))
    per_clause = rendered.groupBy("clause_id").agg(F.array_sort(F.collect_list(
        F.struct("o", "n", "cond_no", "owning", "body"))).alias("lines"))
    clause_text = per_clause.select("clause_id", F.array_join(F.transform("lines", lambda x, i: F.concat(
        F.when(x["owning"], F.lit("O/ "))
        .otherwise(F.concat(F.when(i == 0, F.lit("")).otherwise(F.lit("& ")),
                            F.when(x["n"], F.lit("N/ ")).otherwise(F.lit("W/ ")))),
        x["body"], F.lit("\n"))), "").alias("clause_text"))
    per_rule = (clauses.join(clause_text, "clause_id", "left")
                .groupBy("rule_id").agg(F.array_sort(F.collect_list(
                    F.struct("clause_no", F.coalesce("clause_text", F.lit("")).alias("t")))).alias("cl")))
    text = F.array_join(F.transform("cl", lambda x: x["t"]), " OR \n")
    sliced = F.substring(text, start, 2 ** 31 - 1 if end is None else max(end - start + 1, 0))
    level = F.coalesce(F.col(rev_level), F.lit(0)) if isinstance(rev_level, str) else F.lit(rev_level)
    known = rules.select("rule_id", level.isin(*VALID_REVISIONS).alias("valid")).distinct()
    return known.join(per_rule, "rule_id", "left").select(
        "rule_id", F.when(F.col("valid"), F.coalesce(sliced, F.lit(""))).alias("rule_text"))


def rule_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The tables that :func:`render_rules` takes from one table that holds records of all types, each of which names the
    record it belongs to as its parent."""
    def of(record_type: str, parent: str, name: str | None = None, **columns: str) -> DataFrame:
        rows = records.where(F.col("record_type") == record_type)
        own = [F.col("record_id").alias(name)] if name else []
        return rows.select(F.col("parent_id").alias(parent), *own, *[F.expr(e).alias(c) for c, e in columns.items()])

    parameters = of("rule_parameters", "cond_id", code="parameter", obsolete="obsolete = 1", operator="operator", expected="expected")
    return {
        "rules": of("rules", "_", "rule_id", revision_level="revision_level"),
        "clauses": of("rule_clauses", "rule_id", "clause_id", clause_no="clause_no"),
        "conditions": of("rule_conditions", "clause_id", "cond_id", cond_no="condition_no", owning="owning = 1",
                         negated="negated = 1", cond_type="condition_type"),
        "tokens": of("rule_tokens", "cond_id", kind="token_source", token="token", obsolete="obsolete = 1"),
        "params": parameters.drop("expected"),
        "values": parameters.select("cond_id", F.posexplode("expected").alias("value_order", "value")),
    }


def run_render_rule_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_rules(**rule_tables(load(spark, data_dir, "rule_records")), rev_level="revision_level")
