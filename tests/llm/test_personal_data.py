"""Personal data against plain regular expressions.  All addresses and numbers are made up."""

import random
import re

from tickframe.llm.personal_data import KINDS, find_personal_data


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(int(c) for c in reversed(digits))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
}


def plain_spans(text):
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        for m in re.finditer(RULES[kind][0], text or "")
        if RULES[kind][1](m[0], re.sub("[^0-9]", "", m[0]))
    ]


def test_fixed_rules_equal_plain_expressions(spark):
    rng = random.Random(3)
    parts = [
        "a@b.c", "x.y+z%@mail-1.example.com", "@", ".", "1.2.3.4", "256.1.1.1", "000001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+1 (212) 555-0123", "+49 30 1234567", "+1", "+123", "(", ")", "-", " ", " ", "\n", "é", "\U0001f600", "7", "12", "a", "_", "A9", "/",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "a@b.c.@d.e_f@g.h", "1.2.3.4.5.6.7.8", "a" * 3_000, "9" * 3_000, "x@" + "y." * 3_000, "1." * 3_000, "+1(" * 3_000, "a@b.c " * 3_000]
    table = spark.createDataFrame([(i, t, 1, "v") for i, t in enumerate(texts)], "doc_id long, text string, row int, value string")
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in got[i] if s["base"]] == plain_spans(text)
        base = [(s["start"], s["end"]) for s in got[i] if s["base"]]
        if len(base) < 100:
            assert not any(a < s["end"] and s["start"] < b for s in got[i] if not s["base"] for a, b in base)


def test_very_long_texts(spark):
    texts = ["a" * 2_000_000, "9" * 2_000_000, "x@" + "y." * 500_000, "a@b.c " * 100_000]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: len(r["spans"]) for r in got.collect()} == {0: 0, 1: 0, 2: 1, 3: 100_000}


def test_looser_forms_are_judged_by_votes(spark):
    sure = [f"Call +1 212 555 01{i:02} or mail a{i}@example.com" for i in range(60)] + [f"Order 4111-1111-1111-11{i:02}, page 12 34" for i in range(20, 60)]
    said = ["my phone is (212) 555-0199 today", "write to jane (at) example (dot) com"]
    clean = ["on 2024-01-02 we paid 1 000 000", "version 10.20 of item 123 456 789 012", "nothing here"]
    rows = [(i, t) for i, t in enumerate(sure + said + clean)]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = [[rows[i][1][s["start"] : s["end"]] for s in got[i]] for i in range(len(sure), len(rows))]
    assert found == [["(212) 555-0199"], ["jane (at) example (dot) com"], [], [], []]


def test_empty_tables_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, "d@e.f")], "doc_id long, text string")
    assert find_personal_data(table.where("false")).count() == 0
    assert [len(r["spans"]) for r in find_personal_data(table).collect()] == [1, 1, 1]
