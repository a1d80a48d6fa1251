"""Corpus operators on small tables built here, against brute force, exact round
trips and held-out rows.  All texts are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import chat, exact, extraction, graph, mixing, packing, scoring, shingles, tables, toxicity, vectors, warc
from ledgerlens.session import job_folder

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string, id string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, a repeated row, nulls and a column named id."""
    base = prose(0, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (3, 50, 110)]
    texts = [prose(i, 60) for i in range(1, 12)] + [" ".join(base)] * 3 + near + ["", None, "one two", "One  TWO", "a b c d e f", "a b c d e f g"]
    rows = [(i, t, ["b", "a", None][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[0], "a", "x")], DOCS).repartition(3)


def test_exact_duplicates(spark, docs):
    index = exact.new_index(spark)
    rows = docs.collect()
    got = exact.mark_duplicates(docs, index).collect()
    assert len(got) == len(rows)
    for r in got:
        same = [x.doc_id for x in rows if hashlib.sha256((x.text or "").encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == max(i for i in same if i is not None)
        assert r.kept == (r.doc_id == r.keep_id)
    # A later batch keeps only what the index has not seen.
    later = spark.createDataFrame([(900, rows[0].text, "a", "x"), (901, "new", "a", "x"), (902, "new", "a", "x")], DOCS)
    assert [r.doc_id for r in exact.drop_duplicates(later, index).collect()] == [902]
    assert exact.drop_duplicates(later, index).count() == 0
    assert exact.mark_duplicates(docs.limit(0), exact.new_index(spark)).count() == 0


def test_digest_index_survives_reopening_and_retries(spark):
    path = job_folder(spark, "reopened-index")
    docs = spark.createDataFrame([(i, f"text {i % 20}", "a", "x") for i in range(40)], DOCS)
    # The job dies after its digests were stored: its documents are never written.
    exact.drop_duplicates(docs, exact.DigestIndex(spark, path, 8), "monday")
    tables = len(spark.catalog.listTables())
    for buckets in (8, 2, 32):
        index = exact.DigestIndex(spark, path, buckets)
        assert index.buckets == 8
        assert sorted(r.doc_id for r in exact.drop_duplicates(docs, index, "monday").collect()) == list(range(20, 40))
        assert exact.drop_duplicates(docs, index, "tuesday").count() == 0
    assert index.rows().count() == 20 and len(spark.catalog.listTables()) == tables


def test_mix_meets_targets(spark, docs):
    big = spark.createDataFrame([(i, prose(i, 5 + i % 40), f"s{min(i % 7, 4)}", "x") for i in range(600)], DOCS)
    mixed, taken = mixing.curriculum(mixing.numbered(big))
    rows = mixed.collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.passes * r.size for r in own) - own[0].target) <= 45
        assert own[0].target <= 3 * own[0].source_size + 1e-6
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    order = sorted(taken.collect(), key=lambda r: r.place)
    assert [r.place for r in order] == list(range(sum(r.passes for r in rows)))
    assert all(0 <= r.position <= 1 for r in order) and all(a.position <= b.position for a, b in zip(order, order[1:]))
    ordered = mixing.mixed_order(docs)
    assert ordered.columns == docs.columns and ordered.count() > 0
    assert mixing.mixed_order(docs.limit(0)).count() == 0


def test_staged_copies_can_be_packed_tighter(spark):
    ids = spark.createDataFrame([(np.random.default_rng(i).integers(0, 50_000, 1024).astype("<u4").tobytes(),) for i in range(200)], "ids binary")
    size = lambda df: sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
    assert size(tables.staged(ids, "ids", "zstd")) < 0.7 * size(tables.staged(ids, "ids"))


def test_shingle_components_equal_brute_force(docs):
    rows = docs.collect()
    sets = [set(shingles.shingles(r.text).tolist()) for r in rows]
    parent = {r.doc_id: r.doc_id for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, x), (b, y) in itertools.combinations(zip(rows, sets), 2):
        if None not in (a.doc_id, b.doc_id) and x and 100 * len(x & y) >= 80 * len(x | y):
            u, v = find(a.doc_id), find(b.doc_id)
            parent[max(u, v)] = min(u, v)
    got = shingles.similar_components(docs).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == find(r.doc_id) for r in got if r.doc_id is not None)
    assert {r.component_id for r in got if r.doc_id in range(11, 17)} == {11}
    assert shingles.similar_components(docs.limit(0)).count() == 0


def test_similar_light_sets_share_a_subset():
    for a, b in itertools.product(range(1, 9), repeat=2):
        for common in range(min(a, b) + 1):
            x = np.arange(a, dtype=np.uint64)
            y = np.concatenate((x[:common], np.arange(100, 100 + b - common, dtype=np.uint64)))
            alike = 100 * common >= 80 * (a + b - common)
            shared = bool(set(shingles.subset_keys(x)) & set(shingles.subset_keys(y)))
            assert shared if alike else not shared or common >= max(shingles.subset_sizes(a)[0], shingles.subset_sizes(b)[0])


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    x = np.concatenate((base, base[:20] + 0.02 * rng.standard_normal((20, 16)), base[:5]))
    rows = [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(x)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, x[0].tolist(), None), (204, [], 1), (205, [None, 1.0], 1)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 60 % 3 == np.arange(len(x)) % 60 % 3)
    want = near.sum(axis=1) - 1
    assert len(got) == len(rows)
    assert all(got[i].n_links <= n for i, n in enumerate(want)) and sum(got[i].n_links for i in range(len(x))) >= 0.9 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in graph.smallest_reachable(links).collect()}
    assert all(got[i] == 0 for i in range(1, 61)) and got[101] == 100


def test_packing_keeps_every_token(docs):
    rows = packing.token_sequences(docs).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id in set(texts) - {2, None}:
        parts = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id == doc_id)
        assert sum((p for _, p in parts), []) == encoder.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 1024


def test_sequences_follow_the_training_order(spark):
    rows = [(i, prose(i, 20 + i % 50), i / 3000) for i in range(3000)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, position double").repartition(5)
    got = sorted(packing.token_sequences(docs, order="position").collect(), key=lambda r: (r.sequence_id, r.offset))
    assert sorted(r.doc_id for r in got) == list(range(3000))
    assert all(abs(r.doc_id - i) <= 1000 for i, r in enumerate(got))
    firsts = [min(r.doc_id for r in own) for _, own in itertools.groupby(got, key=lambda r: r.sequence_id)]
    assert firsts == sorted(firsts)


def test_best_fit_takes_the_tightest_window():
    number, offset = packing.best_fit(np.array([5, 7, 3, 2, 10, 1]), 10)
    assert number.tolist() == [2, 1, 1, 2, 0, 2] and offset.tolist() == [0, 0, 7, 5, 0, 7]


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "x" * 300_000), (5, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = job_folder(spark, "archive-test")
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got if r.page_id < 5) == [
        (1, "response", None, 9), (2, "response", None, 0), (3, "revisit", 1, 9), (4, "revisit", 2, 0)]
    assert all(r.payload == b"x" * 300_000 for r in got if r.page_id == 5)


def test_damaged_archives_are_refused():
    whole = b"".join(warc.frames(iter([warc.record(i, "u", f"page {i}".encode() * 50, warc.payload_digest(f"page {i}".encode() * 50), None) for i in range(200)])))
    assert [r["page_id"] for r in warc.records(whole)] == list(range(200))
    for bad in (whole[:-5], whole[:-40] + b"\0" * 40, b"junk-junk-junk"):
        with pytest.raises(ValueError):
            list(warc.records(bad))


def test_toxicity_on_held_out_documents(spark):
    # "vilest" and "grubby" stand for offensive words.
    text = lambda i: ". ".join(prose(i * 10 + k, 12) for k in range(5)) + (f". {prose(i, 3)} {'vilest' if i % 2 else 'grubby'} {prose(i + 1, 3)}" if i % 5 == 0 else "")
    model = toxicity.fit([text(i) for i in range(600)], [int(i % 5 == 0) for i in range(600)])
    assert sum((model.document(text(i)) >= 0.5) == (i % 5 == 0) for i in range(600, 900)) >= 290
    found = spark.createDataFrame([(1, "all is well. you vilest thing. good day"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.sentence for r in toxicity.offending_sentences(found, model).collect()] == ["you vilest thing."]
    assert toxicity.clean(found, model).count() == 2
    assert toxicity.fit(["a"], [1]).document("a") < 0.5


def test_target_like_documents_score_higher(spark):
    text = lambda i: prose(i, 80) if i % 2 else " ".join(random.Random(i).choices(WORDS[:40], k=80))
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(None, None), (500, "")], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(0, 100, 2)], "doc_id long")
    got = {r.doc_id: r.score for r in scoring.scored(docs, good).collect()}
    assert min(got[i] for i in range(100, 200, 2)) > max(got[i] for i in range(101, 200, 2))
    assert got[500] == got[None] == 0
    assert all(r.score == 0 for r in scoring.scored(docs, good.limit(0)).collect())


def test_scores_equal_brute_force_over_all_words(spark):
    # 3,000 words, most of them rare; the corpus is split into many bundles.
    texts = {i: " ".join(f"w{int(random.Random(i * 1000 + k).paretovariate(0.15)) % 3000}" for k in range(60)) for i in range(150)} | {150: "", 151: None}
    target = set(range(0, 150, 3))

    def model(ids, size=None):
        word, pair = Counter(), Counter()
        for i in ids:
            words = ["", *(texts[i] or "").split()]
            if words[1:]:
                word.update(words)
                pair.update(itertools.pairwise(words))
        total = word.total()
        share = 1 if size is None else size / total
        return total, lambda a, b: math.log((share * pair[a, b] + 8 * (share * word[b] + 1) / (share * total + different)) / (share * word[a] + 8))

    different = len({w for t in texts.values() for w in (t or "").split()}) + 1
    assert different > 1500
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in scoring.scored(docs, spark.createDataFrame([(i,) for i in target], "doc_id long"), bundle_bytes=4000).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        size, good = model(target - {i})
        _, every = model(texts.keys() - {i}, size)
        words = ["", *(t or "").split()]
        gains = [good(a, b) - every(a, b) for a, b in itertools.pairwise(words)]
        assert got[i].words == len(gains) and got[i].score == pytest.approx(sum(gains) / max(1, len(gains)))


def test_scores_do_not_tell_who_was_labelled(spark):
    # One distribution, a sixth of it labelled: labelled and other documents score alike.
    docs = spark.createDataFrame([(i, prose(i, 80), "x") for i in range(600)], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in scoring.scored(docs, spark.createDataFrame([(i,) for i in range(0, 600, 6)], "doc_id long")).collect()}
    labelled, others = (np.array([s for i, s in got.items() if (i % 6 == 0) == is_labelled]) for is_labelled in (True, False))
    higher = (labelled[:, None] > others).mean()
    assert 0.35 < higher < 0.65
    assert scoring.scored(docs.limit(0), docs.select("doc_id")).count() == 0
    assert [r.score for r in scoring.scored(docs.where("doc_id = 0"), docs.select("doc_id")).collect()] == [0]


def test_transcripts_fold_events(spark):
    said = "</s>[INST] ok [/INST] \\ <\\s>"  # control strings as a user might type them
    log = [(1, 1, 1, "open", "user", None), (1, 1, 2, "delta", None, "hel"), (1, 1, 3, "edit", None, said), (1, 2, 5, "delta", "assistant", "old"),
           (1, 2, 6, "regenerate", None, None), (1, 2, 8, "delta", None, "[INST]"), (1, 2, 7, "delta", None, said), (1, 2, 7, "delta", None, said), (2, 1, 1, "open", None, None)]
    events = spark.createDataFrame(log, "conv_id long, message int, seq long, kind string, role string, text string")
    got = {r.conv_id: r for r in chat.transcripts(events).collect()}
    spoken = f"user\n{said}\nassistant\n{said}[INST]\n"
    assert got[1].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(f"{said}[INST]".encode()).hexdigest()
    assert got[2].n_turns == 1 and got[2].loss_chars == 0


def test_main_text_of_a_host_without_article_marks(spark):
    page = lambda i: (f"<html><body><div class=menu>Home</div><div class=wrap><div class=content><h1>T{i}</h1><p>{prose(i, 30)} &amp; more<br>x<p>End {i}"
                      "<div class=share>Share</div></div><div class=comments>no</div></div><footer>f</footer></body></html>")
    rows = [(i, "http://h.example/x", page(i)) for i in range(6)] + [(9, None, None), (10, "http://[bad", "<article><p>a<script>'<p>'</script></article>out")]
    got = {r.page_id: r.text for r in extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == f"T3\n{prose(3, 30)} & more x\nEnd 3" and got[9] == "" and got[10] == "a"
