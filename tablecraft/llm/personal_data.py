"""Finding personal data in texts, by its form and by where it stands.

Mail addresses, internet addresses, card and phone numbers of the usual forms are found by fixed patterns. They are the
seeds of a bootstrap that also finds identifiers in unusual forms ("ann (at) example", a phone number without its country
code): the words around an identifier are its contexts, and contexts and identifiers form a graph. A context is trusted
when nearly all that stands in it, of one kind, is known to be personal data; whatever else of that kind stands in a
trusted context becomes known too, which may make further contexts trustworthy in the next round.

All steps are DataFrame operations. Texts are read once; what follows works on the spans found in them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

KINDS = ("email", "ip", "card", "phone")

#: A context is trusted when known identifiers / (all identifiers in it + 2) reaches this share: 8 of 8, or 12 of 13.
LEAST_TRUST = 0.8
ROUNDS = 5

# The patterns don't go back over what they have matched, so that long runs of letters or digits take linear time. A
# match can't start inside a run whose start failed, but it can where the last match ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers up to 255, with any zeros before them.
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{0,2}|[2-9][0-9]?)?"

#: What may be an identifier of unusual form: mail addresses in words or without a full domain, groups of hexadecimal
#: digits, and groups of digits.
_UNUSUAL = (r"(?<![A-Za-z0-9._%+-])(?:"
            r"[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+"
            r"|[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+"
            r"|\(?[0-9](?:[\x20()./-]{0,2}+[0-9])++)(?![A-Za-z0-9])")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the usual form is an identifier."""
    if kind == "ip":
        return match.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(13, 19), F.call_function("luhn_check", _digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _unusual_kind(match: Column) -> Column:
    count = F.length(_digits(match))
    return (F.when(match.rlike(r"@|[(\[]at[)\]]"), "email").when(F.contains(match, F.lit(":")), "ip")
            .when(count.between(13, 19), "card").when(count.between(7, 12), "phone"))


def _value(kind: Column, match: Column) -> Column:
    """An identifier without the liberties of its spelling."""
    return F.when(kind.isin("card", "phone"), _digits(match)).otherwise(F.lower(match))


def _contexts(before: Column, after: Column) -> Column:
    """The words around an identifier in three forms: the word before it, the two before it, one on either side."""
    word, other = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]"
    tail, head = F.lower(F.substring(before, -64, 64)), F.lower(F.substring(after, 1, 64))
    one = F.regexp_extract(tail, rf"({word}){other}*\z", 1)
    two = F.regexp_extract(tail, rf"({word}{other}+{word}){other}*\z", 1)
    follows = F.regexp_extract(head, rf"\A{other}*({word})", 1)
    return F.array_compact(F.array(
        F.when(one != "", F.concat(one, F.lit(" _"))), F.when(two != "", F.concat(two, F.lit(" _"))),
        F.when((one != "") & (follows != ""), F.concat(one, F.lit(" _ "), follows))))


def _described(matches: Column, around: Column, kind_of: Callable[[Column], Column]) -> Column:
    """The matches of a pattern in order: the lengths of what lies before each and of the match, and what it is; of a
    match that is nothing only the lengths are kept. ``around`` are the texts between them."""
    def described(match: Column, i: Column) -> Column:
        kind = kind_of(match)
        known = lambda c: F.when(kind.isNotNull(), c)
        return F.struct(F.length(F.get(around, i)).alias("gap"), F.length(match).alias("length"), kind.alias("kind"),
                        known(_value(kind, match)).alias("value"),
                        known(_contexts(F.get(around, i), F.get(around, i + 1))).alias("contexts"))

    return F.transform(matches, described)


def _spans(found: DataFrame) -> DataFrame:
    """(``row``, ``kind``, ``start``, ``end``, ``usual``, ``value``, ``contexts``) for every identifier of a usual form
    and everything else that may be one. ``found`` has one column of matches for each pattern."""
    columns = [*KINDS, "unusual"]
    matches = reduce(DataFrame.union, [
        found.select("row", F.lit(c).alias("scan"), F.posexplode(c).alias("i", "match")) for c in columns])
    so_far = Window.partitionBy("row", "scan").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    # Dealt by row once, for this sum and for what lies around a span.
    spans = matches.repartition("row").withColumn("end", end).where("match.kind IS NOT NULL").select(
        "row", "match.kind", (F.col("end") - F.col("match.length")).alias("start"), "end",
        (F.col("scan") != "unusual").alias("usual"), "match.value", "match.contexts")
    # An unusual form that overlaps a usual one is part of it, or the other way round.
    in_order = Window.partitionBy("row").orderBy("start", F.desc("usual")).rowsBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("usual")).rowsBetween(
        Window.unboundedPreceding, 0)
    taken_to = F.max(F.when(F.col("usual"), F.col("end"))).over(in_order)
    taken_from = F.min(F.when(F.col("usual"), F.col("start"))).over(backwards)
    free = (F.coalesce(taken_to, F.lit(0)) <= F.col("start")) & (F.coalesce(taken_from, F.col("end")) >= F.col("end"))
    return spans.withColumn("free", free).where("usual OR free").drop("free")


def known_identifiers(spans: DataFrame, least_trust: float = LEAST_TRUST, rounds: int = ROUNDS) -> DataFrame:
    """(``kind``, ``value``) of all identifiers of usual form and of those that trusted contexts lead to.

    It ends when a round finds nothing new, or after ``rounds``: every round trusts the ones before it, so what is found
    late is less certain. Copies of a text change nothing, as each identifier counts once in a context.
    """
    graph = staged(spans.select("kind", "value", F.explode("contexts").alias("context")).distinct(), "contexts")
    known = staged(spans.where("usual").select("kind", "value").distinct(), "known")
    count = known.count()
    for _ in range(rounds):
        scores = (graph.join(known.withColumn("is_known", F.lit(1)), ["kind", "value"], "left").groupBy("kind", "context")
                  .agg((F.count("is_known") / (F.count("*") + 2)).alias("trust")))
        led_to = graph.join(scores.where(F.col("trust") >= least_trust), ["kind", "context"], "left_semi")
        known = staged(known.union(led_to.select("kind", "value")).distinct(), "known")
        before, count = count, known.count()
        if count == before:
            break
    return known


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind as listed in ``KINDS``, then start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, least_trust: float = LEAST_TRUST, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the identifiers of usual form;
    ``usual_spans``, where they stand; ``n_added``, the identifiers that only their contexts gave away; and ``spans``, where
    all of them stand.

    Spans are texts such as ``email:10:25,phone:40:52``, in characters from 0, without the character at the end. Usual
    forms never overlap within a kind. A null text is empty; rows that repeat a ``doc_id`` are documents of their own.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    kinds = {k: lambda match, k=k: F.when(_is_valid(k, match), F.lit(k)) for k in KINDS} | {"unusual": _unusual_kind}
    patterns = _PATTERNS | {"unusual": _UNUSUAL}
    # Split in a step of its own, as the step that describes the matches looks at the parts for every match.
    cut = docs.select(docs["doc_id"], F.monotonically_increasing_id().alias("row"), text.alias("text")).select(
        "doc_id", "row", *[F.split("text", p, -1).alias(f"around_{c}") for c, p in patterns.items()],
        *[F.regexp_extract_all("text", F.lit(p), 0).alias(c) for c, p in patterns.items()])
    found = staged(cut.select("doc_id", "row", *[
        _described(F.col(c), F.col(f"around_{c}"), kind_of).alias(c) for c, kind_of in kinds.items()]), "matches")
    spans = staged(_spans(found), "spans")
    known = known_identifiers(spans, least_trust, rounds)
    added = spans.where("NOT usual").join(known, ["kind", "value"], "left_semi")
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    parts = spans.where("usual").select(added.columns).union(added).select(
        "row", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "usual",
        F.struct(number.alias("kind"), "start", "end").alias("span"))
    every = found.select("row", "doc_id", F.lit(None).cast("boolean"), F.lit(None).cast(parts.schema["span"].dataType))
    of_kind = lambda k: F.count_if(F.col("usual") & (F.col("span.kind") == KINDS.index(k))).alias(f"n_{k}")
    return every.union(parts).toDF("row", "doc_id", "usual", "span").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *map(of_kind, KINDS), F.count_if(~F.col("usual")).alias("n_added"),
        _written(F.collect_list(F.when(F.col("usual"), F.col("span")))).alias("usual_spans"),
        _written(F.collect_list("span")).alias("spans")).drop("row")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents; the spans of usual forms are given by their digest."""
    found = find_personal_data(load(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(F.col("usual_spans").cast("binary"), 256).alias(
        "base_sha256"), "spans", "n_added")
