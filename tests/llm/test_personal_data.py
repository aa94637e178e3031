import re

from pyspark.sql import functions as F

from feedlens.llm.jobs import documents
from feedlens.llm.personal_data import KINDS, find_personal_data, masked
from tests.llm.plain import odd_documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return len(match) < 1000 and all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def spans(text):
    return [(n, m.start(), m.end()) for n, kind in enumerate(KINDS)
            for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]


# Made-up strings near the edges of the patterns.
EDGES = ["a@b.c_x@y.z", "1.2.3.4.5.6.7.8", "999.1.1.1 01.002.3.4", "+1-(2)..3 45678 +12345678)", "a@@b.c a@b a@b.c.",
         "4111 1111-1111 1111", "4111111111111112", "x+1@a-b.c-d%e@f.g", "+123456789012345678", "😀 é@b.cc b@c.dd"]


def test_fixed_patterns_equal_plain_python(spark, small):
    edges = spark.createDataFrame(list(enumerate(EDGES)), "doc_id long, text string")
    for docs in (edges, documents(spark, small), odd_documents(spark)):
        got = find_personal_data(docs).collect()
        want = sorted(((r.doc_id, spans(r.text)) for r in docs.select("doc_id", "text").collect()), key=str)
        assert sorted(((r.doc_id, [tuple(x) for x in r.base]) for r in got), key=str) == want
        assert all(set(r.base) <= set(r.spans) for r in got)
    assert find_personal_data(edges.limit(0)).count() == 0


def test_contexts_find_numbers_without_a_prefix(spark):
    # made-up numbers
    rows = [(i, f"please ring me under +1 555 01{i:02d} 77{i:02d} today") for i in range(10)]
    rows = [(i, t.replace(" 555 ", "555").replace(" 77", "77")) for i, t in rows]
    rows += [(100, "please ring me under 555-012-3456 today"), (101, "order number was 555-012-3456 today"),
             (102, "version 555-012-9999 of it")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in found.collect()}
    assert got[100] == [(3, 21, 33)]
    assert got[102] == []


def test_contexts_find_numbers_written_with_spaces(spark):
    # made-up numbers
    rows = [(i, f"please ring me under +1 (555) 01{i}-77{i}1 today") for i in range(5)]
    rows += [(100, "please ring me under (555) 123-4567, or come"), (101, "please ring me under 555 123 4567 today"),
             (102, "please ring me under (555) 123-4567 2024 times"), (103, "order number was (555) 123-4567 today"),
             (104, "please ring me under 5551234567 10.0.0.1 today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = dict(rows)
    got = {r.doc_id: [(KINDS[k], text[r.doc_id][a:b]) for k, a, b in r.spans] for r in find_personal_data(docs).collect()}
    assert got[0] == [("phone", "+1 (555) 010-7701")]
    assert got[100] == got[102] == [("phone", "(555) 123-4567")]
    assert got[101] == [("phone", "555 123 4567")]
    assert got[103] == []
    assert got[104] == [("ip", "10.0.0.1"), ("phone", "5551234567")]


def test_masking_replaces_each_span_once(spark):
    df = spark.createDataFrame([("é a@b.cc, 1.2.3.4!", [(0, 2, 8), (1, 10, 17), (2, 12, 15)]), ("none", [])],
                               "t string, s array<struct<kind:int,start:int,end:int>>")
    assert [r[0] for r in df.select(masked(F.col("t"), F.col("s"))).collect()] == ["é <email>, <ip>!", "none"]
