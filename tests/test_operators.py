import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecraft.operators import aggregates, dedup, joins, pairs, reshape, sets, windows

PEOPLE = [("ann", 30, 1), ("bob", 25, 2), ("cid", 41, None), ("dee", 35, 4), ("eve", 28, 5)]
PROFILES = [("p1", 1, "x"), ("p2", 2, "y"), ("p2b", 2, "y2"), ("p9", 9, "z"), ("pn", None, "n")]


def test_join_kinds(spark):
    people = spark.createDataFrame(PEOPLE, "name string, age int, person_id int")
    profiles = spark.createDataFrame(PROFILES, "profile string, person_id int, description string")
    counts = {how: joins.join(people, profiles, "person_id", how).count()
              for how in ("inner", "left", "right", "full", "left_semi", "left_anti")}
    assert counts == {"inner": 3, "left": 6, "right": 5, "full": 8, "left_semi": 2, "left_anti": 3}
    assert joins.cross(people, profiles, right_rows_bound=5).count() == 25
    with pytest.raises(ValueError):
        joins.cross(people, profiles, right_rows_bound=10 ** 9)


def test_zip_by_position_uses_given_order(spark):
    left = spark.createDataFrame([(v,) for v in (5, 3, 9, 1)], "a long").repartition(3)
    right = spark.createDataFrame([(v,) for v in (40, 10, 30)], "b long")
    got = [tuple(r) for r in joins.zip_by_position(left, right, ["a"], ["b"]).orderBy("position").collect()]
    assert got == [(1, 1, 10), (2, 3, 30), (3, 5, 40)]
    assert joins.zip_by_position(left, right, ["a"], ["b"], "left").count() == 4


def test_join_roles_and_records(spark):
    fact = spark.createDataFrame([(1, "a", "b"), (2, "a", "zz")], "id int, p string, q string")
    dim = spark.createDataFrame([("a", "T1"), ("b", "T2")], "k string, t string")
    got = joins.join_roles(fact, dim, ["k"], {"p_": ["p"], "q_": ["q"]}, {"t": "type"}).orderBy("id").collect()
    assert [(r.p_type, r.q_type) for r in got] == [("T1", "T2"), ("T1", None)]
    rec = joins.join_as_records(fact, dim, lambda a, b: a["p"] == b["k"], "f", "d").collect()
    assert len(rec) == 2 and rec[0].d.t == "T1"
    assert joins.join_all([fact.select("id", "p"), fact.select("id", "q")], ["id"]).count() == 2


def test_dedup_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c")], "k int, v string")
    got = {r.k: (r.row_count, r.distinct_rows) for r in dedup.duplicate_keys(df, ["k"]).collect()}
    assert got == {1: (3, 2), 2: (2, 1)}
    assert dedup.once_per_key_clustered(df.filter("k = 2"), ["k"], []).count() == 1


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 3.0), ("a", 2, 5.0), ("a", 3, 5.0), ("b", 4, None)], "k string, i int, v double")
    peaks = {(r.k, r.i) for r in aggregates.rows_at_max(df, ["k"], "v").collect()}
    assert peaks == {("a", 2), ("a", 3)}
    bounds = {r.column_name: tuple(r[1:]) for r in aggregates.column_bounds(df, ["i", "v"]).collect()}
    assert bounds == {"i": (1.0, 4.0, 0, 4), "v": (3.0, 5.0, 1, 4)}
    prof = {r.k: r for r in df.groupBy("k").agg(*aggregates.profile(df, "v")).collect()}
    assert prof["b"].v_count == 0 and prof["b"].v_stddev is None and prof["a"].rows == 3
    edges = spark.createDataFrame([("1", "2", "s"), ("2", "1", "s"), ("3", None, "s")], "a string, b string, st string")
    got = {(r.id_a, r.id_b): r.links for r in aggregates.unordered_pair_counts(edges, ["st"], "a", "b").collect()}
    assert got == {("1", "2"): 2, ("3", None): 1}
    w = spark.createDataFrame([(2.5, 2), (None, 3), (4.0, 1)], "m double, n long")
    assert w.agg(aggregates.weighted_mean("m", "n").alias("x")).first().x == 1.5


def test_text_aggregates(spark):
    docs = spark.createDataFrame([("The cat  the", ), ("CAT,",), (None,)], "t string")
    got = {r.word: r.n for r in aggregates.word_counts(docs, "t").collect()}
    assert got == {"the": 2, "cat": 1, "cat,": 1}
    kv = spark.createDataFrame([("a=1",), ("a=2=3",), ("b",)], "t string")
    assert {r.pair_key: r.n for r in aggregates.key_value_counts(kv, "t").collect()} == {"a": 2, "b": 1}


def _plain_neighbours(df):
    w = Window.partitionBy("k").orderBy("t")
    return {(r.k, r.t, r.p, r.n) for r in df.select("k", "t", F.lag("t").over(w).alias("p"),
                                                   F.lead("t").over(w).alias("n")).collect()}


def test_bucketed_neighbours_match_plain_window(spark):
    rows = [("hot", t) for t in [0, 5, 3599, 3600, 7300, 20000, 20001]] + [("cold", 100), ("cold", 90000)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = windows.neighbour_values(df, ["k"], "t", F.floor(F.col("t") / 3600), "p", "n")
    assert {(r.k, r.t, r.p, r.n) for r in got.collect()} == _plain_neighbours(df)


def test_sessionize_matches_brute_force(spark):
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    secs = [0, 1800, 3601, 3601, 5402, 90000, 90000 + 1799, 200000]
    df = spark.createDataFrame([("u", base + dt.timedelta(seconds=s)) for s in secs] + [("v", base)],
                               "user string, ts timestamp")
    got = sorted((r.user, r.ts, r.session_no) for r in windows.sessionize(df, "user", "ts", 1800, 3600).collect())
    expected, session, prev = [], 0, None
    for s in secs:
        if prev is None or s - prev > 1800:
            session += 1
        expected.append(("u", base + dt.timedelta(seconds=s), session))
        prev = s
    assert got == sorted(expected + [("v", base, 1)])


def test_running_sum_by_peers(spark):
    df = spark.createDataFrame([("c", "2024-01-05", 1), ("c", "2024-01-05", 2), ("c", "2024-02-01", 4),
                                ("c", "2024-03-09", None), ("d", "2024-01-01", 7)], "k string, d string, v long")
    got = sorted(tuple(r) for r in windows.running_sum_by_peers(df, ["k"], "d", "v", F.substring("d", 1, 7))
                 .select("k", "d", "v", "running_total").collect())
    assert got == sorted([("c", "2024-01-05", 1, 3), ("c", "2024-01-05", 2, 3), ("c", "2024-02-01", 4, 7),
                          ("c", "2024-03-09", None, 7), ("d", "2024-01-01", 7, 7)])


def test_latest_and_sticky(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z")], "k int, ts int, v string")
    assert {(r.k, r.v) for r in windows.latest_per_key(df, ["k"], "ts").collect()} == {(1, "c"), (2, "z")}
    flags = windows.sticky_running(df, ["k"], "ts", {"seen_b": F.max(F.col("v") == "b")}).orderBy("k", "ts")
    assert [r.seen_b for r in flags.collect()] == [False, True, True, False]


def test_reshape(spark):
    df = spark.createDataFrame([(1, 2.0, None)], "id int, a double, b double")
    assert [tuple(r) for r in reshape.melt(df, ["id"], ["a", "b"]).collect()] == [(1, "a", 2.0), (1, "b", None)]
    nested = spark.createDataFrame([(1, (2, "x")), (2, None)], "id int, s struct<c1:int,c2:string>")
    assert [tuple(r) for r in reshape.flatten_struct(nested, "s").orderBy("id").collect()] == [(1, 2, "x"),
                                                                                               (2, None, None)]
    clash = spark.createDataFrame([(1, (2,))], "c1 int, s struct<c1:int>")
    with pytest.raises(ValueError):
        reshape.flatten_struct(clash, "s")
    arrays = spark.createDataFrame([(1, [1.0, None]), (2, []), (3, None)], "id int, a array<float>")
    assert reshape.explode_array(arrays, "a", "x").count() == 2
    assert [r.s for r in arrays.select(reshape.scale_array("a", 2.0).alias("s")).orderBy("id").collect()] == [
        [2.0, None], [], None]


def test_set_operations(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "i int, s string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (4, "z")], "i int, s string")
    diff = sorted(tuple(r) for r in sets.multiset_difference(a, b).collect())
    assert diff == [("source_only", 1, None), ("source_only", 3, "y"), ("target_only", 2, "x"),
                    ("target_only", 4, "z")]
    assert sorted(r.i for r in sets.except_distinct(a.select("i"), b.select("i")).collect()) == [3]
    assert sets.union_distinct(a, b).count() == 4 and sets.union_all(a, b).count() == 8


def test_check_references_keeps_rejects_with_reasons(spark):
    facts = spark.createDataFrame([(1, "a", 10), (2, "zz", 10), (3, None, 99)], "id int, code string, dim int")
    codes = spark.createDataFrame([("a", "A"), ("a", "A again")], "code string, name string")
    dims = spark.createDataFrame([(10, "ten")], "dim int, label string")
    got = {r.id: (r.status, r.reasons, r.nm) for r in pairs.check_references(facts, [
        ("unknown_code", codes, ["code"], ["code"], {"name": "nm"}),
        ("unknown_dim", dims, ["dim"], ["dim"], {"label": "lb"})]).collect()}
    assert got[1][0] == "good" and got[1][1] == [] and got[1][2] in ("A", "A again")
    assert got[2][:2] == ("rejected", ["unknown_code"])
    assert got[3][:2] == ("rejected", ["unknown_code", "unknown_dim"])


def test_size_for_scales_partitions(spark):
    from tablecraft.session import size_for
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_for(spark, 100 * 2 ** 40) == 200_000
        assert size_for(spark, 10) == spark.sparkContext.defaultParallelism * 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))


def test_cross_join_checks_its_bound(spark):
    small = spark.range(3)
    assert joins.cross(spark.range(2), small, right_rows_bound=3).count() == 6
    with pytest.raises(ValueError):
        joins.cross(spark.range(2), small, right_rows_bound=2)


def test_weighted_mean_rounds_once(spark):
    """0.01 once among n zeros: the mean 0.01 x 10000 / 20001 lies just under half a cent, 0.01 / 2 right on it."""
    df = spark.createDataFrame([("under", 0.01, 10000), ("under", 0.0, 10001), ("half", 0.01, 10001), ("half", 0.0, 10001),
                                ("minus", -0.01, 10001), ("minus", 0.0, 10001), ("none", None, 3)], "k string, m double, n long")
    found = dict(df.groupBy("k").agg(aggregates.weighted_mean("m", "n").alias("x")).collect())
    assert found == {"under": 0.0, "half": 0.01, "minus": -0.01, "none": None}


def test_bucketed_windows_keep_null_keys(spark):
    rows = [(k, v, i) for i, (k, v) in enumerate([(None, 5), (None, 5), (None, 7), ("a", 1), ("a", None), ("b", 2)])]
    df = spark.createDataFrame(rows, "k string, v int, i int")
    ranked = windows.bucketed_ranks(df, ["k"], "v", ["i"], buckets=4)
    plain = windows.ranks(df, ["k"], [F.col("v").desc()], [F.col("i").asc()])
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    total = windows.running_sum_by_peers(df, ["k"], "i", "v", F.floor(F.col("i") / 2))
    assert {r.i: r.running_total for r in total.collect()} == {0: 5, 1: 10, 2: 17, 3: 1, 4: 1, 5: 2}


def test_words_come_most_frequent_first(spark):
    df = spark.createDataFrame([("b a  B c",), ("a b",), (None,)], "t string")
    assert [tuple(r) for r in aggregates.word_counts(df, "t").collect()] == [("b", 3), ("a", 2), ("c", 1)]
