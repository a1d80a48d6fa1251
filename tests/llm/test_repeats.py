"""Periodic runs against a search of every period.  All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgerlens.llm import repeats


def every_run(words):
    """Runs by trying each period at each place, shortest period of a stretch only."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e, q) for (s, e), q in found.items())


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    n = rng.randint(0, 300)
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(n)]
    for _ in range(rng.randint(0, 5) if n else 0):
        start = rng.randrange(n)
        period = rng.randint(1, 1 + (n - start) // 4)
        for i in range(start, rng.randint(start, n)):
            words[i] = words[start + (i - start) % period]
    assert [tuple(map(int, r)) for r in repeats.find_runs(np.array(words, dtype=np.int64))] == every_run(words)


def test_documents(spark):
    long = " ".join(f"w{i % 700}" for i in range(200_000))
    texts = ["a " * 7, "x a b\ta b a b  a b y", "a b c", "", None, "no repeats in this one", "a " * 7, long, "A a A a A a A", "a b " * 4 + "c c c c c c c"]
    docs = spark.createDataFrame([(i if i else None, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string, words string")
    rows = {r.doc_id or 0: r for r in repeats.with_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = [(0, 200_000, 700)] if text is long else [(s, e - s, q) for s, e, q in every_run(words)]
        assert [tuple(r) for r in rows[i].runs] == want
        repeated = {k for s, n, q in want for k in range(s + q, s + n)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    for r in repeats.repetition(docs).collect():
        runs = rows[r.doc_id or 0].runs
        best = max(runs, key=lambda x: (Fraction(x.length, x.period), -x.start), default=None)
        assert r.n_runs == len(runs) and (r.start, r.length, r.period) == (tuple(best) if best else (None,) * 3)
        assert r.exponent_milli == (1000 * best.length // best.period if best else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert repeats.repetition(docs.limit(0)).count() == 0
