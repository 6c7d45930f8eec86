"""Personal data against a plain version. All names, numbers and addresses are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import personal_data
from tests.llm.rows import documents, odd_documents, with_clashes

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def brute(text):
    spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(form, text or "") if is_valid(kind, m[0])]
             for kind, form in FORMS.items()]
    return tuple(map(len, spans)), ",".join(span for of_kind in spans for span in of_kind)


TEXTS = [
    "mail a.b@example.com_c@example.org or x@y@z.example", "😀 ann@example.com.", "a@b", "@", "x@-.-", "é@example.com",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 00255.0.0.010", "1.2.3", "card 4111 1111 1111 1111 or 4111111111111112",
    "4111-1111-1111-1111 5500-0000-0000-0004", "+49 (30) 1234-567. +1 + 2 +12345678901234567", "+1 (523) 555-1055, x", "12",
    "+4111111111111111", "1.1.1.1@example.com"]


def by_id(found):
    return {r.doc_id: r for r in found.collect()}


def test_usual_forms_match_the_plain_version(spark):
    found = by_id(personal_data.find_personal_data(documents(spark, list(enumerate(TEXTS)))))
    for i, text in enumerate(TEXTS):
        row = found[i]
        assert ((row.n_email, row.n_ip, row.n_card, row.n_phone), row.usual_spans) == brute(text), text


@given(st.lists(st.text(alphabet="1205.+-( )@ab_\n😀", max_size=60), min_size=20, max_size=200))
@settings(max_examples=5, deadline=None)
def test_random_texts_match_the_plain_version(spark, texts):
    found = by_id(personal_data.find_personal_data(documents(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        assert found[i].usual_spans == brute(text)[1], text


def test_contexts_lead_to_unusual_forms(spark):
    rows = [(i, f"Please write to user{i}@example.com today, or call my number +1 555 01{i:02} 999.") for i in range(30)]
    rows += [(100, "Please write to kim (at) example (dot) org today."), (101, "call my number 0555 7788 12 now"),
             (102, "The order 0555 7788 13 was sent."), (103, "Order kim (at) example (dot) org"),
             (104, "the order 0555 7788 14 was sent")]
    found = by_id(personal_data.find_personal_data(documents(spark, rows)))
    assert found[100].spans == "email:16:42" and found[100].n_added == 1 and found[100].n_email == 0
    assert found[101].spans == "phone:15:27"
    assert found[103].spans == "email:6:32", "a known identifier is known wherever it stands"
    assert all(found[i].spans == "" for i in (102, 104)), "numbers in other contexts are left alone"
    assert all(found[i].spans == found[i].usual_spans and found[i].n_email == found[i].n_phone == 1 for i in range(30))


def test_a_context_shared_with_other_numbers_is_not_trusted(spark):
    rows = [(i, f"number +1 555 01{i:02} 999") for i in range(30)] + [(50 + i, f"number 55 01{i:02} 999") for i in range(20)]
    assert personal_data.find_personal_data(documents(spark, rows)).where("n_added > 0").count() == 0


def test_later_rounds_build_on_earlier_ones(spark):
    seeds = [(i, f"reach user{i}@example.com") for i in range(20)]
    bridge = [(100 + i, f"reach p{i} (at) example") for i in range(2)]
    bridge += [(200 + i, f"author user{i}@example.com") for i in range(10)]
    bridge += [(300 + i, f"author p{i} (at) example") for i in range(2)] + [(400, "author q (at) example")]
    spans = lambda rounds: by_id(personal_data.find_personal_data(documents(spark, seeds + bridge), rounds=rounds))[400].spans
    assert spans(1) == "" and spans(5) == "email:7:21"


def test_odd_long_and_empty_tables(spark):
    odd = with_clashes(odd_documents(spark))
    rows = personal_data.find_personal_data(odd).collect()
    assert len(rows) == 10 and all(r.spans == "" for r in rows)
    long_texts = ["7" * 300_000, "a" * 300_000, "1." * 150_000, "a@" * 100_000, "+1 " * 60_000, "10.0.0.1 " * 40_000]
    found = by_id(personal_data.find_personal_data(documents(spark, list(enumerate(long_texts)))))
    assert [found[i].n_ip for i in (2, 5)] == [37_500, 40_000]
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_all_documents(spark, mid_dir):
    found = by_id(personal_data.run_personal_data(spark, mid_dir))
    for doc in spark.read.parquet(f"{mid_dir}/documents.parquet").collect():
        counts, spans = brute(doc.text)
        row = found[doc.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == counts
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(row.spans.split(","))


def test_no_python_in_the_plan(spark, small_dir):
    plan = personal_data.run_personal_data(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
