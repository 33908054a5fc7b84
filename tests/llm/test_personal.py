"""Personal data against plain patterns, and discovery by context.  All names and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from tidemark.llm.personal import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checked(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return True


def test_usual_formats_match_plain_patterns(spark):
    rng = random.Random(4)
    bits = ["a.b@c.de", "@", "x@y", ".com", "1.2.3.4", "256.1.1.1", "001.02.3.4", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+49 (30) 123.456-78", "+", "1", " ", "-", "é", "🙂", "word", "\n", "_d@e.f-g.h", "0000000000000", "%", "(", "99999999999999999999.1.1.1"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(600)]
    texts += ["", None, "1 " * 50_000, "a" * 200_000 + "@", "1" * 100_000, "+1" + "(" * 50_000]
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    got = {(r.doc_id, r.kind, r.start, r.end, r.found) for r in personal_data(df).filter("usual").collect()}
    want = {(i, k, *m.span(), m[0]) for i, t in enumerate(texts) if t and len(t) < 1000
            for k, p in PLAIN.items() for m in re.finditer(p, t) if checked(k, m[0])}
    assert got == want


def test_contexts_reveal_other_formats(spark):
    rng = random.Random(1)
    number = lambda: "".join(rng.choices("0123456789", k=9))
    rows = [f"the order of {i} items, Phone: +1 555 {number()} please" for i in range(30)]
    rows += ["Phone: 030 / 1234-5678 or later", "the 1234567 items", "of 7654321 items, the 1234567 again", "nothing"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [(r.doc_id, r.kind, r.found) for r in personal_data(df).filter("not usual").collect()]
    assert got == [(30, "phone", "030 / 1234-5678")]


def test_contexts_without_a_blank(spark):
    rng = random.Random(2)
    number = lambda: "".join(rng.choices("0123456789", k=9))
    rows = [f"the order of {i} items, Tel:+1 555 {number()} or (+1 555 {number()}) please" for i in range(30)]
    rows += ["Tel:030 / 1234-5678 or later", "the (1234567) items", "(see above) " * 90, "Tel:none"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [(r.doc_id, r.kind, r.found) for r in personal_data(df).filter("not usual").collect()]
    assert got == [(30, "phone", "030 / 1234-5678")]


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
