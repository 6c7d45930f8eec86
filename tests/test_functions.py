import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablecraft.functions import casts, decimals, json as tjson, money, rules, text


def test_text_cleaning(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("   ",), (None,), ("NULL",), ("x\t",)], "s string")
    got = df.select(text.blank_to_null("s").alias("b"), text.lower_with_sentinels("s").alias("l"),
                    text.normalized("s").alias("n")).collect()
    assert [r.b for r in got] == [" a ", None, None, None, "NULL", "x\t"]
    assert [r.l for r in got] == [" a ", "", "   ", None, None, "x\t"]
    assert [r.n for r in got] == ["A", "", "", None, "NULL", "X\t"]  # trim removes spaces only


def test_keys(spark):
    df = spark.createDataFrame([("12345678901X23", "a", None)], "c string, a string, b string")
    r = df.select(text.splice_key("c", [(1, 11), (13, 14)]).alias("k"),
                  text.composite_key(["a", "b"], "|").alias("strict"),
                  text.composite_key(["a", "b"], "|", skip_nulls=True).alias("loose"),
                  text.composite_key(["a", "b"], "|", fallback="none").alias("fb")).first()
    assert (r.k, r.strict, r.loose, r.fb) == ("1234567890123", None, "a", "none")


def test_safe_casts(spark):
    df = spark.createDataFrame([(" 12 ", "1.5", "n/a", "2024-01-02")], "a string, b string, c string, d string")
    r = df.select(casts.try_cast_text("a", "int").alias("a"), casts.try_cast_text("b", "int").alias("b"),
                  casts.try_cast_text("c", "double").alias("c"), casts.try_cast_text("d", "date").alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == (12, None, None, dt.date(2024, 1, 2))
    r = spark.range(1).select(casts.epoch_text(F.lit(1687651200), "yyyyMMdd").alias("k")).first()
    assert r.k == "20230625"


def test_money_in_cents_and_exact_means(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,)], "x double")
    # 1.005 is stored just below the tie, so it rounds down; the others round away from zero.
    assert [r.c for r in df.select(money.to_cents("x").alias("c")).collect()] == [100, 268, -13]
    ties = spark.createDataFrame([(1, 4.7), (1, 4.8), (1, 4.8), (1, 4.8), (2, -0.005), (2, None)], "g int, x double")
    got = {r.g: r.m for r in ties.groupBy("g").agg(money.exact_mean("x").alias("m")).collect()}
    assert got == {1: 4.78, 2: -0.01}  # 4.775 and -0.005 round away from zero


def test_rules_first_match_wins(spark):
    df = spark.createDataFrame([(5,), (15,), (None,), (99,)], "v int")
    label = rules.first_match([(F.col("v") < 10, "low"), (F.col("v") < 20, "mid"), (F.col("v") < 100, "any")])
    ranged = rules.label_ranges(F.col("v"), [(0, 9, "a"), (10, 19, "b")], "other")
    mapped = rules.recode(F.col("v").cast("string"), {"5": "five"}, "unknown")
    got = df.select(label.alias("l"), ranged.alias("r"), mapped.alias("m"), rules.indicator(F.col("v") > 10)
                    .alias("i")).collect()
    assert [tuple(r) for r in got] == [("low", "a", "five", 0), ("mid", "b", "unknown", 1),
                                       (None, "other", "unknown", 0), ("any", "other", "unknown", 1)]


def test_decimal_bytes_round_trip(spark):
    values = [0, 1, -1, 127, 128, -128, -129, 255, 256, -256, 123456, -987654321, 10 ** 15, None]
    df = spark.createDataFrame([(v,) for v in values], "c long")
    enc = df.select("c", decimals.encode_cents("c").alias("e"))
    escaped = enc.select("c", decimals.decode_escaped_decimal("e").alias("d")).collect()
    for r in escaped:
        assert r.d == (None if r.c is None else decimal.Decimal(r.c) / 100)
    # The same bytes after JSON unescaping (raw characters) decode alike.
    raw = enc.select("c", F.get_json_object(F.concat(F.lit('{"b":"'), "e", F.lit('"}')), "$.b").alias("raw"))
    got = raw.select("c", decimals.decode_escaped_decimal("raw").alias("d")).collect()
    assert all(r.d == (None if r.c is None else decimal.Decimal(r.c) / 100) for r in got)
    assert enc.filter("c = 128").first().e == "\\u0000\\u0080"


def test_wide_decimal_bytes(spark):
    # Sixteen bytes: wider than 64 bits.
    big = -(10 ** 37) + 12345
    hexed = (big % (1 << 128)).to_bytes(16, "big").hex().upper()
    r = spark.range(1).select(decimals.signed_big_endian(F.lit(hexed), 2, 38).alias("d")).first()
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        assert r.d == decimal.Decimal(big) / 100


def test_parse_object_and_render(spark):
    schema = tjson.text_fields(["a", "b"])
    # Made-up JSON texts, the second deliberately truncated.
    df = spark.createDataFrame([('{"a":1,"b":null}',), ('{"a":',), ("[1]",), (None,)], "v string")
    parsed = df.select(tjson.parse_object("v", schema).alias("p")).collect()
    assert parsed[0].p.a == "1" and parsed[0].p.b is None and [r.p for r in parsed[1:]] == [None, None, None]
    # Made-up texts: white space around an object is allowed, anything else beside it is not.
    odd = ['\n\t {"a":"x"} \r\n', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':'x'}", "5", ""]
    df = spark.createDataFrame(list(enumerate(odd)), "i int, v string").select("i", tjson.parse_object("v", schema).alias("p"))
    assert {r.i: r.p and r.p.a for r in df.collect()} == {0: "x"} | dict.fromkeys(range(1, 7))
    r = spark.createDataFrame([(1, None, 'q"x')], "i long, n string, s string").select(
        tjson.to_json_object(["i", "n", "s"]).alias("j")).first()
    assert r.j == '{"i":1,"s":"q\\"x"}'


def test_text_after_an_object_makes_it_invalid(spark):
    # Made-up values; all but the first two hold more than one object.
    values = ['{"a":"1"}', ' {"a":"]"}\n', '{"a":"1"}]', '{"a":"1"}] trailing', '{"a":"1"}, {"a":"2"}', '{"a":"1"} x',
              '{"a":"1"}}', '{"a":"1"},"end"]', '{"a":"1"']
    df = spark.createDataFrame([(v,) for v in values], "v string").select(tjson.parse_object("v", tjson.text_fields(["a"])))
    assert [r[0] and r[0].a for r in df.collect()] == ["1", "]"] + [None] * 7
