"""The stages of the corpus pipeline one after the other on a small corpus.  All texts are made up for the tests."""

import os
import random

import corpus_pipeline
from ledgerlens.llm import toxicity
from ledgerlens.llm.tables import staged


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choices([f"word{i}" for i in range(500)], k=n)) + "."
    clean = [prose(rng.randint(30, 90)) for _ in range(150)]
    toxic = [f"{prose(20)} you vile horrid wretch. {prose(20)}" for _ in range(60)]
    near = clean[0].replace("word1 ", "changed ", 1) if "word1 " in clean[0] else clean[0][:-1] + " end."
    texts = [*clean, *toxic, clean[3], clean[3], near, "", None]
    rows = [(i, t, rng.choice(["a", "b", None]), "x", "y", None) for i, t in enumerate(texts)]
    names = "doc_id long, text string, source string, position string, toxicity string, training_position string"
    docs = spark.createDataFrame(rows, names)
    spark.createDataFrame([(i, int(150 <= i < 210)) for i in range(210)], "doc_id long, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, scratch), name)
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert set(docs.columns) == {"doc_id", "text", "source", "position", "toxicity", "training_position"}
    assert set(kept["toxicity"]) == {*range(150), *range(210, len(texts))}
    copies = [3, 210, 211]
    assert len(set(kept["exact_dedup"]) & set(copies)) == 1 and len(kept["exact_dedup"]) == len(kept["toxicity"]) - 3
    assert len(set(kept["near_dedup"]) & {0, 212}) == 1 and len(kept["near_dedup"]) == len(kept["exact_dedup"]) - 1
    assert set(kept["packing"]) == set(kept["source_mix"]) <= set(kept["near_dedup"])
    assert docs.agg({"length": "sum"}).first()[0] > 3000


def test_features_are_counted_exactly():
    texts = [f"bad{i % 5} filler{i} only{i}" if i % 2 else f"good{i % 6} filler{i}" for i in range(400)]
    labels = [i % 2 for i in range(400)]
    want = toxicity.fit(texts, labels)
    cells, toxicity.CELLS = toxicity.CELLS, 3       # every feature shares its cell with others
    try:
        assert toxicity.fit(texts, labels) == want and want.weights
    finally:
        toxicity.CELLS = cells
