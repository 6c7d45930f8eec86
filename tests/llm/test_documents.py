"""Operators on documents against brute force, on small rows with oddities."""

import itertools
import os
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecraft.llm import exact_dedup, line_dedup, mixing, packing, sharding, simhash, toxicity
from tests.llm.rows import DOCUMENTS, documents, odd_documents, with_clashes
from tests.oracle import assert_matches_sql


def new_index(spark):
    name = f"digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, name, buckets=4)
    return name


# Exact dedup

def test_exact_dedup_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(exact_dedup.run_exact_dedup(spark, folder), folder, exact_dedup.EXACT_DEDUP_SQL)


def test_later_loads_keep_what_the_index_holds(spark):
    index = new_index(spark)
    first = documents(spark, [(5, "a"), (6, "a"), (7, "b")])
    second = documents(spark, [(1, "a"), (9, "a"), (8, "c"), (2, "B")])
    kept = lambda df: {(r.doc_id, r.keep_id, r.kept) for r in df.collect()}
    assert kept(exact_dedup.deduplicate(first, index)) == {(5, 6, False), (6, 6, True), (7, 7, True)}
    expected = {(1, 6, False), (9, 6, False), (8, 8, True), (2, 2, True)}
    assert kept(exact_dedup.deduplicate(second, index)) == expected
    assert kept(exact_dedup.deduplicate(second, index)) == expected, "a load that is run again changes nothing"
    assert spark.table(index).count() == 4


def test_exact_dedup_of_odd_rows(spark):
    rows = exact_dedup.deduplicate(with_clashes(odd_documents(spark)), new_index(spark)).collect()
    assert len(rows) == 10
    by_id = {r.doc_id: r for r in rows if r.doc_id}
    assert by_id[4].group_size == 3 and by_id[3].keep_id == 4, "null and empty texts are equal"
    assert by_id[7].kept and by_id[7].group_size == 2
    assert exact_dedup.deduplicate(documents(spark, []), new_index(spark)).count() == 0


def test_index_side_of_the_anti_join_is_not_shuffled(spark):
    index = f"digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, index)
    fresh = spark.range(9).selectExpr("unhex(hex(id)) AS digest")
    plan = fresh.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" in plan.toString() and plan.toString().count("Exchange hashpartitioning") == 1


# SimHash

def brute_fingerprint(text, shingle=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ONE two\tthree  four", "é É ß one two three ÀB c d e f",
                                  "a b c d e f g", "x " * 500])
def test_text_fingerprint(text):
    found = simhash.text_fingerprint(None if text is None else text.encode(), 4)
    assert found % (1 << 64) == brute_fingerprint(text)


def smallest_reachable(ids, linked):
    reach = {i: i for i in ids}
    while True:
        new = {i: min([reach[i]] + [reach[j] for j in ids if linked(i, j)]) for i in ids}
        if new == reach:
            return reach
        reach = new


def test_near_fingerprints_all_link(spark):
    random = np.random.default_rng(3)
    prints = {}
    for base in range(12):
        value = int(random.integers(0, 1 << 63)) << 1 | base % 2
        for bits in (0, 1, 2, 3, 4, 5, 8):
            for bit in random.choice(64, bits, replace=False):
                value ^= 1 << int(bit)
            prints[len(prints)] = value
    table = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in prints.items()],
                                  "first_id long, fingerprint long")
    links = {tuple(sorted(r)) for r in simhash.link_fingerprints(table, 4).collect()}
    assert links == {(i, j) for i, j in itertools.combinations(prints, 2)
                     if (prints[i] ^ prints[j]).bit_count() <= 4}


def test_fingerprint_index_is_never_sent_to_every_task(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("first_id")).write.parquet(
        f"{tmp_path}/prints")
    links = simhash.link_fingerprints(spark.read.parquet(f"{tmp_path}/prints"), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    prints = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    reach = smallest_reachable(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    found = simhash.run_simhash_dedup(spark, small_dir).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", reach[i]) for i, p in prints.items()}


def test_near_duplicates_of_odd_rows(spark):
    docs = with_clashes(odd_documents(spark))
    found = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found[(2, 1)] == 1 and found[(7, 7)] == 2 and found[(4, 3)] == 1 and found[(None, 3)] == 1
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 1, 6: 1, 7: 1, None: 2}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_different_documents_with_one_id_stay(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in ("apple", "stone", "river"))
    docs = documents(spark, [(1, a), (5, a), (5, b), (5, b), (5, c), (6, b), (7, c), (7, "one more text")])
    kept = Counter((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == {(1, a): 1, (5, b): 1, (5, c): 1, (7, "one more text"): 1}
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(1, 1), (5, 1), (5, 5), (6, 5), (7, 5), (7, 7)}


# Line dedup

def test_boilerplate_lines_go_within_their_site(spark):
    rows = [(i, f"Menu\nown text {i}\n\n Menu ", "a") for i in range(8)] + [(20 + i, f"text {i}\nMenu", "b") for i in
                                                                          range(3)] + [(30, None, "a"), (31, "x", None), (40, "Menu\nalone", "c")]
    found = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()}
    assert found[3] == ("own text 3\n", 11)
    assert found[21] == ("text 1", 6), "a menu on all pages of a small site"
    assert found[40] == ("Menu\nalone", 10), "a single page shares no line"
    assert found[30] == (None, None) and found[31] == ("x", 1)


def test_copies_of_a_page_are_not_boilerplate(spark):
    rows = [(i, "a copied page\nwith two lines") for i in range(30)] + [(100 + i, f"page {i}") for i in range(30)]
    texts = [r.text for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()]
    assert texts.count("a copied page\nwith two lines") == 30


def test_versions_of_an_article_keep_their_text(spark):
    article = [f"sentence {i} of an article that stands on the site twice" for i in range(20)]
    changed = [*article[:7], "a sentence that was changed later", *article[8:]]
    other = [[f"line {j} of page {i}, which has text of its own" for j in range(6)] for i in range(36)]
    rows = [(i, "\n".join(["Home", "Updated today.", *lines])) for i, lines in enumerate([article, changed, *other])]
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()}
    assert found == dict(enumerate([article, changed, *other]))


def kept_lines(pages, max_ratio=0.05, min_pages=2, share=0.8):
    """The lines that stay on the pages of one site, by comparing all pages."""
    own = [list(dict.fromkeys(x.strip(" ") for x in text.split("\n") if x.strip(" "))) for text in dict.fromkeys(pages)]

    def common(groups):
        count = Counter(line for group in groups for line in group)
        return {line for line, n in count.items() if n >= min_pages and n > max_ratio * len(groups)}

    on = Counter(line for lines in own for line in lines)
    of_copies, others = set(), []
    for lines in own:
        shared = [line for line in lines if on[line] > 1]
        if shared and len(shared) >= share * len(lines) and sum(map(len, shared)) >= share * sum(map(len, lines)):
            of_copies |= set(lines)
        else:
            others.append(lines)
    dropped = common(others + ([of_copies] if of_copies else []))
    return ["\n".join(x for x in text.split("\n") if x.strip(" ") not in dropped or not x.strip(" ")) for text in pages]


def test_line_dedup_of_random_sites_matches_the_plain_version(spark):
    random = np.random.default_rng(3)
    sites = {}
    for site in range(12):
        menu = [f" menu {i} " for i in range(random.integers(0, 5))]
        articles = [[f"{site} text {a} {i}" * random.integers(1, 4) for i in range(random.integers(1, 12))] for a in range(25)]
        sites[str(site)] = []
        for _ in range(random.integers(1, 45)):
            lines = [*menu, *articles[random.integers(0, 25)], ""]
            sites[str(site)].append("\n".join(line for line in lines if random.random() > 0.1))
    rows = [(i, text, site) for i, (site, text) in enumerate((s, t) for s, texts in sites.items() for t in texts)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == [text for texts in sites.values() for text in kept_lines(texts)]


def test_line_dedup_of_odd_rows(spark):
    docs = with_clashes(odd_documents(spark))
    found = line_dedup.drop_boilerplate(docs, min_pages=1, max_ratio=0.9)
    assert found.columns == docs.columns and found.count() == 10
    assert line_dedup.drop_boilerplate(documents(spark, [])).count() == 0


# Mixing

def targets_by_hand(sizes, weights, cap):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > cap * sizes[s]]
        for s in over or free:
            target[s] = float(cap * sizes[s]) if over else left * weight[s] / total
        left -= sum(target[s] for s in over)
        free = free - set(over) if over else set()
    return target


def test_mix_meets_its_targets(spark, mid_dir):
    rows = mixing.run_source_mix(spark, mid_dir).collect()
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken <= 3 * r.size
    assert target == pytest.approx(targets_by_hand(sizes, mixing.WEIGHTS, 3))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.run_source_mix(spark, mid_dir).collect()), key=str)


def test_targets_stop_at_three_times_a_source(spark):
    words = {"a": 10, "b": 2000, "é": 30, None: 900}
    docs = documents(spark, [(i, "w " * n, s) for i, (s, n) in enumerate(words.items())])
    found = {r.source: (r.target, r.source_size) for r in mixing.plan_mix(docs).collect()}
    expected = targets_by_hand(words, mixing.WEIGHTS, 3)
    assert {s: t for s, (t, _) in found.items()} == pytest.approx(expected)
    assert found["a"] == (30.0, 10)


def test_documents_are_taken_as_often_as_their_chance(spark):
    lengths = [5] * 400 + [20] * 300 + [80] * 100
    docs = documents(spark, [(i, "w " * n, "a") for i, n in enumerate(lengths)] + [(9000 + i, "w " * 50, "b") for i in range(400)])
    docs = mixing.staged(docs, "docs")
    mean = sum(lengths) / len(lengths)
    score = lambda n: n / (n + mean)
    mean_score = sum(n * score(n) for n in lengths) / sum(lengths)
    taken, words, seeds = Counter(), [], 10
    for seed in range(seeds):
        rows = mixing.plan_mix(docs, weights=(1.0, 5.0), seed=seed).where("source = 'a'").collect()
        taken.update(r.size for r in rows if r.copies)
        words.append(sum(r.taken for r in rows))
    chance = rows[0].target / rows[0].source_size
    assert 0.2 < chance < 0.8 and max(abs(w - rows[0].target) for w in words) <= 40
    for n, count in Counter(lengths).items():
        expected = chance * (1 + (1 - chance) * (score(n) - mean_score))
        spread = (expected * (1 - expected) / (count * seeds)) ** 0.5
        assert taken[n] / (count * seeds) == pytest.approx(expected, abs=4 * spread + 0.01), n
    assert taken[80] / 100 > 1.3 * taken[5] / 400


def test_mix_of_odd_rows_repeats_rows_as_planned(spark):
    docs = with_clashes(odd_documents(spark))
    plan = Counter()
    for r in mixing.plan_mix(docs).collect():
        plan[r.doc_id] += r.copies
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +plan
    assert mixing.plan_mix(documents(spark, [])).count() == 0 == mixing.mix(documents(spark, [])).count()


# Sharding

def test_shards_have_equal_bytes(spark, mid_dir):
    rows = sharding.run_kd_sharding(spark, mid_dir).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert len(rows) == len(texts) and sorted(sizes) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in rows)


def test_equal_rows_are_spread_over_shards(spark):
    docs = documents(spark, [(i, "same text") for i in range(4000)])
    sizes = Counter(r.shard for r in sharding.assign_shards(docs, target_bytes=17 * 500).collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(sizes.values())


def test_shards_of_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    found = sharding.assign_shards(with_clashes(docs), shards=3)
    assert found.count() == 10 and found.where("doc_id = 3").first().size == 8
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(tuple, back.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert sharding.assign_shards(documents(spark, []), shards=3).count() == 0


# Packing

def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*e.ids, 2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_packing_keeps_every_token(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = dict(zip(texts, encoded(list(texts.values()))))
    rows = packing.run_sequence_packing(spark, small_dir).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(part) == r.length <= 1024 and zlib.crc32(part.tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    for doc_id, found in pieces.items():
        lengths = [length for _, _, length in sorted(found)]
        assert sum(lengths) == len(ids[doc_id]) and lengths[1:] == [1024] * (len(lengths) - 1)
    assert len(pieces) == len(texts)
    assert len(sequences) <= 1.02 * -(-sum(map(len, ids.values())) // 1024) + 1


def test_end_of_text_marks_within_a_text_are_one_token(spark):
    """The texts are made up for the test."""
    texts = ["<|endoftext|>", "one  <|endoftext|>\n two<|endoftext|><|endoftext|>", "<|endoftext| >", "it's <|ENDOFTEXT|>"]
    pieces = packing.cut_pieces(documents(spark, list(enumerate(texts))), packing.default_vocabulary(), with_ids=True)
    assert [r.ids for r in pieces.orderBy("doc_id").collect()] == encoded(texts)


def test_packing_in_many_rounds(spark):
    lengths = np.random.default_rng(5).integers(1, 1024, 3000).tolist() + [600] * 500
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    placed = packing.pack(pieces, task_items=300).selectExpr("members[0].piece_id AS sequence_id", "inline(members)").collect()
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, lengths[r.piece_id]))
    assert sorted(r.piece_id for r in placed) == list(range(3500))
    for places in bins.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    alone, _ = packing.best_fit(np.array(lengths), 1024)
    assert len(bins) <= 1.03 * (alone.max() + 1)


def test_packed_sequences_hold_the_documents(spark):
    docs = odd_documents(spark)
    ids = Counter(map(tuple, encoded([r.text or "" for r in docs.collect()])))
    parts = defaultdict(list)
    for r in packing.packed_sequences(with_clashes(docs)).collect():
        assert len(r.input_ids) == sum(r.lengths) <= 1024
        ends = [0, *itertools.accumulate(r.lengths)]
        for doc_id, a, b in zip(r.doc_ids, ends, ends[1:]):
            parts[doc_id].append(tuple(r.input_ids[a:b]))
    assert ids[parts[1][0]] == 2 and parts[3] == [(2,)] and len(parts[7]) == 2
    assert sum(map(len, parts[6])) == max(map(len, ids))
    assert packing.packed_sequences(documents(spark, [])).count() == 0 == packing.pack_documents(documents(spark, [])).count()


# Toxicity

def test_chain_finds_held_out_toxic_documents(spark):
    """The insults and the harmless words are made up for the test."""
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]
    rows, labels = [], []
    for i in range(900):
        toxic, junk = i % 6 == 0, i % 5 == 0
        text = list(random.choice(words, 60)) + ["blurk" + random.choice(["ed", "ing", "s"])] * toxic + ["BUY"] * junk
        rows.append((i, " ".join(random.permutation(text))))
        if i < 600:
            labels.append((i, int(not junk), int(toxic)))
    docs = documents(spark, rows)
    found = toxicity.judge(docs, docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {r.doc_id for r in found if r.rejected} == {i for i in range(900) if i % 6 == 0}


def test_earlier_categories_inform_later_ones():
    random = np.random.default_rng(2)
    first = random.integers(0, 2, 400)
    features = [np.array([1 + y, 10 + random.integers(0, 50)], "<u4") for y in first]
    chain = toxicity.fit_chain(features, np.column_stack([first, first]))
    assert len(chain.models[1].chained) == 1 and chain.models[1].chained[0] > 0
    low, high = (chain.probabilities({f})[1] for f in (1, 2))
    assert low < chain.threshold < high


def test_toxicity_of_odd_rows(spark):
    docs = with_clashes(odd_documents(spark))
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.judge(docs, docs, none).where("rejected").count() == 0
    missing = spark.createDataFrame([(1, None, 1), (2, 1, None), (3, 1, 0)], none.schema)
    kept = toxicity.drop_toxic(docs, docs, missing)
    assert kept.columns == docs.columns and kept.count() == 10
    assert toxicity.judge(documents(spark, []), docs, missing).count() == 0


def test_documents_schema_is_that_of_the_tables(spark, small_dir):
    found = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    assert [f.name for f in found] == [part.split()[0] for part in DOCUMENTS.split(", ")]
