"""Usual forms against plain regular expressions, and learning from context. All personal data here is made up for the test."""

import hashlib
import random
import re

from voltcast.llm.personal_data import KINDS, known_forms, personal_data

FORMS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def passes(kind, text):
    digits = [int(d) for d in text if d in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def expected(text):
    return [(k, *m.span()) for k, form in enumerate(FORMS) for m in re.finditer(form, text) if passes(k, m[0])]


def test_usual_forms_equal_plain_expressions():
    draw = random.Random(1)
    parts = ["a@b.c", "@", ".", "-", "+", "é", " ", "4111 1111 1111 1111", "1.2.3.4", "255", "256", "0", "000", "x_y", "+1 (555) 010-0199", "\n", "(", "7", "b.de"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert known_forms(text) == expected(text), text
    assert known_forms("a" * 300_000 + "1" * 300_000 + "@") == []


def test_context_finds_unseen_identifiers(spark):
    rows = [(i, f"Please write to user{i}@mail.example now, or dial me +1 555 010 01{i:02d}.") for i in range(10, 30)]
    rows += [(100, "é Please write to jane7(at)mail now"), (101, None), (102, ""), (103, "version v2 of 10 things"), (104, "write to"), (105, "1.2.3.4 " * 3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kind string")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        base = expected(text or "")
        written = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base)
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(b[0] == k for b in base) for k in range(4)]
        assert got[i].spans == ("email:18:31" if i == 100 else written)


def test_common_numbers_are_not_identifiers(spark):
    rows = [(i, f"Please write to user{i}@mail.example now") for i in range(100)]
    rows += [(100, "Please write to 2 of them"), (101, "Please write to jane7(at)mail now")]
    rows += [(200 + i, f"chapter{'abcdefghij'[i]} has 2 parts") for i in range(10)]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[101] == "email:16:29"
    assert {got[i] for i in got if i >= 200 or i == 100} == {""}


def test_numbers_in_groups_and_patterns_of_one_word(spark):
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    rows = [(i, f"{name} tel. +49 30 555 01{i:02d} {name}") for i, name in enumerate(names)]
    rows += [(50 + i, f"{name} +49 30 555 02{i:02d} (mobile) {name}") for i, name in enumerate(names)]
    rows += [(100, "Smith tel. 030 123 4567"), (101, "tel. 0301234567"), (102, "Jones 030 765 4321 (mobile)"), (103, "rows 1 2 3"), (104, "tel. " + "123 " * 7)]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(100, 104)] == ["phone:11:23", "phone:5:15", "phone:6:18", ""]
    assert all(got[i].count("phone") == 1 for i in range(36))


def test_words_of_any_length_are_told_apart(spark):
    same, other = "w" * 500, "w" * 499 + "v"
    rows = [(i, f"x{i} {same} user{i}@mail.example") for i in range(10)]
    rows += [(100, f"x {same} jane7(at)mail"), (101, f"x {other} jane8(at)mail"), (102, "a@b.example," * 20_000)]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[100], got[101]) == ("email:503:516", "")
    assert got[102].count("email") == 20_000


def test_empty_tables(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
