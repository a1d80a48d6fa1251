"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a job of ``(spark, folder)``
that applies it to a whole table of that folder:

* ``exact``      persistent digest index for exact duplicates
* ``vectors``    near duplicates among embeddings
* ``mixing``     curriculum that mixes sources to target weights
* ``scoring``    cross-entropy difference between two n-gram models
* ``shingles``   near duplicates by Jaccard similarity of word shingles
* ``packing``    token sequences filled by best-fit decreasing
* ``warc``       zstandard web archives, written and read
* ``toxicity``   sentence-level toxicity learned from document labels
* ``chat``       chat transcripts folded from event logs
* ``extraction`` main text of web pages by per-host wrappers
* ``repeats``    periodic runs of words within a text
* ``alignment``  tokens of two tokenizers matched to each other
* ``decontamination`` benchmark passages found by a positional index
"""
