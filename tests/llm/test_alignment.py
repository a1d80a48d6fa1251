"""Token alignment against a plain merge of both tokenizers' ends.  All texts are made up for the tests."""

import bisect
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def letters():
    """The characters that stand for the bytes 0-255 in the first vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def groups_of(tokenizers, text):
    if not text:
        return []
    first, second = tokenizers
    byte = letters()
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if b"".join(t for _, t in a) != b" " + text.encode() or b"".join(t for _, t in b) != b" " + text.encode():
        return []
    ends = lambda tokens: np.cumsum([len(t) for _, t in tokens]).tolist()
    cuts = sorted(set(ends(a)) & set(ends(b)))
    groups = [([], []) for _ in cuts]
    for side, tokens in enumerate((a, b)):
        for (i, _), end in zip(tokens, ends(tokens)):
            groups[bisect.bisect_left(cuts, end)][side].append(i)
    return groups


def test_documents_equal_plain_merge(spark, tokenizers):
    rng = random.Random(1)
    parts = ["The", "straße", "unbelievable", "日本語", "🙂", "naïve", "<|endoftext|>", "</s>", "\n\n", "  ", "1234567", "----------", "aaaaaaaaaaaaa", "x_y", "привет", "."]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "a\x00b\t\r\n", texts[0], texts[0], "word " * 60_000, "q" * 30_000]
    docs = spark.createDataFrame([(i if i != 4 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    groups = {i if i != 4 else None: groups_of(tokenizers, t) for i, t in enumerate(texts)}
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in groups.items()}
    held = Counter(pair for own in links.values() for pair in own)
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    got = alignment.alignment(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert len(got) == len(texts)
    for r in got:
        g, own = groups[r.doc_id], links[r.doc_id]
        listing = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert r.groups_sha256 == (hashlib.sha256(listing.encode()).hexdigest() if g else "")
        assert r.n_links == sum(own.values()) and r.count_sum == sum(n * held[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if held[p] == best[p[0]])
    assert alignment.alignment(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_rare_pairs_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"word{(i * k) % 17}" for k in range(20))) for i in range(30)], "doc_id long, text string")
    run = lambda: sorted(map(tuple, alignment.alignment(docs, os.environ["TOKENIZER_DIR"]).collect()))
    want = run()
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 5)
    monkeypatch.setattr(alignment, "LINKS", 7)
    assert run() == want


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_common_ends(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 400))
    ends = [np.unique(np.append(rng.integers(1, size + 1, rng.integers(1, size + 1)), size)) for _ in range(2)]
    cuts = alignment.shared_cuts(*ends, np.array([len(ends[0]) - 1]))
    assert ends[0][cuts].tolist() == np.intersect1d(*ends).tolist()
