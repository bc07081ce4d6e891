"""Personal data against the plain patterns, and terms that give an entity away."""

from __future__ import annotations

import hashlib
import random
import re

from skiplens.llm import disclosure

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return (
        [("email", *m.span()) for m in EMAIL.finditer(text)]
        + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
        + [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    )


def test_patterns_equal_plain_ones():
    pick = random.Random(1)
    # Made-up fragments of addresses and numbers, put together at random.
    parts = ["a", "é", "@", ".", "mail", "-", "+", "1", "0255", "12.3", " ", "(", ")", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-2030", "b@c.de", "%", "\n", "10.0.0.1", "9"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 14)))
        assert disclosure.patterned(text) == plain(text), text
    long = "a" * 300_000 + "1" * 300_000 + "+" + " " * 300_000 + "@" * 1000 + "1.1.x" * 100_000
    assert disclosure.patterned(long) == []


def test_terms_that_only_stand_beside_an_entity_are_private(spark):
    pick = random.Random(2)
    filler = lambda n: " ".join("".join(pick.choices("abcdefgh", k=2)) for _ in range(n))
    # Made-up people: one is only ever named beside the address, "contact" stands everywhere.
    docs = [(i, f"{filler(30)} contact Zelda Quux at zq@example.org {filler(30)}") for i in range(20)]
    docs += [(100 + i, f"{filler(40)} contact us at {filler(40)}") for i in range(300)]
    copies = [(500 + i, "rare passage by Humbert hh@example.org that was copied") for i in range(50)]
    odd = [(900, None), (901, ""), (None, docs[0][1]), (0, docs[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in docs + copies + odd], "doc_id long, text string, spans string")
    rows = disclosure.private_spans(table).collect()
    assert len(rows) == table.count()
    text_of = dict(docs + copies + odd)
    for r in rows:
        terms = [text_of[r.doc_id or 0][s.start : s.end] for s in r.spans if s.kind == "term"] if r.spans else []
        assert terms == (["Zelda", "Quux"] if r.doc_id is None or r.doc_id < 100 else []), (r.doc_id, terms)
    clean = {r.doc_id: r for r in disclosure.sanitise(table).collect()}
    assert clean[3].text == text_of[3].replace("Zelda Quux", "[name] [name]").replace("zq@example.org", "[email]")
    assert clean[900].text is None and clean[901].text == "" and clean[150].text == text_of[150] and clean[150].spans == "x"
    assert disclosure.private_spans(table.limit(0)).count() == 0


def test_given_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for r in docs:
        spans = plain(r.text or "")
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(s[0] == kind for s in spans) for kind in disclosure.KINDS]
        want.append((r.doc_id, *counts, hashlib.sha256(written.encode()).hexdigest(), written))
    rows = disclosure.document_disclosures(spark, odd_dir).collect()
    assert any(r.spans for r in rows)
    found = [(*r[:6], ",".join(s for s in r.spans.split(",") if not s.startswith("term"))) for r in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
