"""Find benchmark passages in training texts with a positional inverted index.

``token_postings`` stores where every word of every document stands.  Each file of
the index holds its own documents' postings sorted by word, so building it needs
no shuffle and a word that is everywhere burdens no single task.

To find a phrase, the lists of its two rarest words are shifted by the words'
places in the phrase and intersected: what remains are starts at which both fit.
The other words are then looked up at their places, so matches are exact.
``close_matches`` finds looser copies: the words of a phrase near each other in
any order.

Only DataFrame functions are used.  Words are runs of letters and digits, with A-Z
in lower case; every other ASCII character parts words.  A null or empty text
has no words and stays in the index, so that it appears in the result.  Every row
of the documents counts for itself, whether its id is null or repeated.  Items
with one id count once; an item without id goes by the empty id.  Other columns are
ignored, and empty tables give no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from .tables import read, staged

#: Everything but ASCII characters that are neither letters nor digits.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _lowered(word: Column) -> Column:
    # Most words have no capitals; ``lower`` tells so at once.
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))


def token_postings(docs: DataFrame) -> DataFrame:
    """The index of ``doc_id, text``: ``row, doc_id, position, term``.

    ``row`` numbers the documents and is fixed once the index is written, which
    ``staged`` or the caller does.  A document without words has one posting
    without term.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    words = numbered.select("row", "doc_id", F.posexplode_outer("words").alias("position", "word"))
    return words.select("row", "doc_id", "position", _lowered(F.col("word")).alias("term")).sortWithinPartitions("term", "row", "position")


def item_phrases(items: DataFrame, length: int = 10) -> tuple[DataFrame, DataFrame]:
    """All stretches of ``length`` words of ``item_id, text``; a shorter item is one.

    Returns the distinct phrases, ``phrase, terms``, and which item holds which:
    ``phrase, item_id``.
    """
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.transform(_words(F.col("text")), _lowered).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    cut = words.where(F.size("words") > 0).select("item_id", "words", starts.alias("start"))
    held = cut.select("item_id", F.slice("words", F.col("start"), length).alias("terms")).distinct()
    phrases = staged(held.select("terms").distinct().select(F.monotonically_increasing_id().alias("phrase"), "terms"), "phrases")
    return phrases, staged(held.join(phrases, "terms").select("phrase", "item_id"), "phrase_items")


def _ranked_terms(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words of the phrases that can occur, numbered from the rarest:
    ``phrase, term, place, rarity, n``."""
    terms = phrases.select("phrase", F.size("terms").alias("n"), F.posexplode("terms").alias("place", "term"))
    counts = join_dimension(postings.select("term"), terms.select("term").distinct(), ["term"], "inner").groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    own = Window.partitionBy("phrase")
    known = terms.join(counts, "term").withColumn("known", F.count(F.lit(1)).over(own)).where("known = n")
    return staged(known.select("phrase", "term", "place", F.row_number().over(own.orderBy("times", "place")).alias("rarity"), "n"), "phrase_terms")


def phrase_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where the phrases occur word for word: ``phrase, row, start, n``.

    ``postings`` is a written index and ``phrases`` holds ``phrase, terms``.
    """
    terms = _ranked_terms(postings, phrases)
    rare, rest = terms.where("rarity <= 2"), terms.where("rarity > 2")
    lists = join_dimension(postings.select("row", "position", "term"), rare, ["term"], "inner")
    shifted = lists.select("phrase", "row", (F.col("position") - F.col("place")).alias("start"), "n").where("start >= 0")
    both = shifted.groupBy("phrase", "row", "start", "n").agg(F.count(F.lit(1)).alias("fit")).where("fit = least(n, 2)")
    starts = staged(both.drop("fit"), "phrase_starts")
    places = starts.join(rest.drop("n"), "phrase").select("phrase", "row", "start", (F.col("start") + F.col("place")).alias("position"), "term")
    # No word stands at two places, so there is no hot key to spread.
    asked = staged(places.select("row", "position", "term").distinct(), "phrase_places")
    there = join_dimension(postings.select("row", "position", "term"), asked, ["row", "position", "term"], "inner", salt_buckets=1)
    missing = places.join(there, ["row", "position", "term"], "left_anti")
    return starts.join(missing, ["phrase", "row", "start"], "left_anti")


def close_matches(postings: DataFrame, phrases: DataFrame, within: int = 20) -> DataFrame:
    """Places where all words of a phrase stand near each other: ``phrase, row, position``.

    ``position`` is that of the phrase's rarest word; each other word occurs at most
    ``within`` words before or after it.
    """
    terms = _ranked_terms(postings, phrases)
    rarest = terms.where("rarity = 1")
    others = terms.join(rarest.select("phrase", F.col("term").alias("rarest")), "phrase").where("term <> rarest").select("phrase", "term").distinct()
    anchors = staged(join_dimension(postings.select("row", "position", "term"), rarest, ["term"], "inner").select("phrase", "row", "position"), "phrase_anchors")
    stretch = F.floor(F.col("position") / within)
    asked = anchors.join(others, "phrase").withColumn("stretch", F.explode(F.sequence(stretch - 1, stretch + 1)))
    near = postings.select("row", "term", F.col("position").alias("at"), F.floor(F.col("position") / within).alias("stretch"))
    found = asked.join(near, ["row", "stretch", "term"]).where(F.abs(F.col("at") - F.col("position")) <= within)
    seen = found.groupBy("phrase", "row", "position").agg(F.count_distinct("term").alias("seen"))
    needed = terms.groupBy("phrase").agg((F.count_distinct("term") - 1).alias("needed"))
    return (anchors.join(needed, "phrase").join(seen, ["phrase", "row", "position"], "left")
            .where("coalesce(seen, 0) = needed").select("phrase", "row", "position"))


def overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of every document lies in passages of the items.

    One row per document: its words, those inside a stretch of ``length`` words
    shared with an item, the number of such items and a digest of their ids.
    """
    postings = staged(token_postings(docs), "postings")
    phrases, held = item_phrases(items, length)
    matches = staged(phrase_matches(postings, phrases), "phrase_matches")
    hit = matches.select("row", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1))).distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    found = matches.select("phrase", "row").distinct().join(held, "phrase").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (postings.groupBy("row", "doc_id").agg(F.count("position").alias("n_words")).join(hit, "row", "left").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages within all documents of ``folder``."""
    return overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
