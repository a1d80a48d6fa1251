"""Benchmark passages against a plain search.  All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from ledgerlens.llm import decontamination as dc
from ledgerlens.llm.tables import staged

LOWER = str.maketrans(dc.UPPER, dc.LOWER)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(rng, n):
    return [f"w{int(40 * rng.random() ** 3)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    items = [" ".join(prose(rng, n)) for n in (30, 12, 10, 10)] + ["Éa éa, B-b 12", "w0 w0", "", None, "w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1", "never-seen words " * 9]
    docs = []
    for i in range(80):
        text = prose(rng, rng.randint(0, 120))
        if i % 3 == 0:
            part = words(rng.choice(items[:4]))
            at, a = rng.randint(0, len(text)), rng.randint(0, 5)
            text[at:at] = part[a:a + rng.randint(5, 30)]
        docs.append(rng.choice([" ", "\n", ", "]).join(text).replace("w3", "W3"))
    docs += ["x Éa éa b B 12 y", "x éa éa b b 12", "w1 " * 40, "", None, "w0", docs[0], " ".join(["w0 w0"] * 20_000)]
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate(docs)] + [(7, docs[9], "x")]
    items = [(i if i != 3 else None, t) for i, t in enumerate(items)] + [(1, items[0])]
    return (spark.createDataFrame(rows, "doc_id long, text string, term string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


def test_overlap_equals_plain_search(tables):
    docs, items = tables
    grams = {}
    for item in items.collect():
        own = words(item.text)
        for s in range(max(len(own) - 10, 0) + 1 if own else 0):
            grams.setdefault(tuple(own[s:s + 10]), set()).add("" if item.item_id is None else str(item.item_id))
    want = []
    for doc in docs.collect():
        own, hit, held = words(doc.text), set(), set()
        for n in {len(g) for g in grams}:
            for s in range(len(own) - n + 1):
                if tuple(own[s:s + n]) in grams:
                    hit |= set(range(s, s + n))
                    held |= grams[tuple(own[s:s + n])]
        want.append((doc.doc_id, len(own), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit)))
    got = [tuple(r) for r in dc.overlap(docs, items).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[-1] for r in got) > 20


def test_close_matches_equal_plain_search(spark, tables):
    docs, _ = tables
    postings = staged(dc.token_postings(docs), "postings")
    phrases = spark.createDataFrame([(0, ["w20", "w3", "w30"]), (1, ["w39"]), (2, ["w25", "nowhere"]), (3, ["w12", "w12", "w33"])], "phrase long, terms array<string>")
    texts = {}
    for r in postings.where("term is not null").collect():
        texts.setdefault(r.row, {})[r.position] = r.term
    count = lambda term: sum(t == term for text in texts.values() for t in text.values())
    want = set()
    for p in phrases.collect():
        rarest = min(p.terms, key=lambda t: (count(t), p.terms.index(t)))
        for row, text in texts.items():
            for at in (k for k, t in text.items() if t == rarest):
                if all(any(text.get(k) == t for k in range(at - 8, at + 9)) for t in p.terms):
                    want.add((p.phrase, row, at))
    got = [tuple(r) for r in dc.close_matches(postings, phrases, within=8).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {p for p, _, _ in want} == {0, 1, 3}


def test_empty_tables(tables):
    docs, items = tables
    assert dc.overlap(docs.limit(0), items).count() == 0
    assert dc.overlap(docs, items.limit(0)).where("contaminated or n_items > 0").count() == 0
