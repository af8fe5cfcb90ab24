"""Benchmark decontamination with a distributed positional inverted index.

The index stores postings (term, document, position) of the training texts, for the terms
that occur in the benchmark. Each benchmark window is a phrase. Its rarest term's postings,
moved back by the term's place in the phrase, give the possible starts; these are intersected
with the postings of the next rarest term and then of all others. What is left are exact
phrase matches, or with ``slack`` proximity matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import stored
from eventflow.sources.tables import read_table

WINDOW = 10
#: How far the words of a proximity match may stand off their places: a word added or left out moves others by one.
NEAR = 1


def words(text: Column) -> Column:
    """Runs of digits, letters and all non-ASCII characters, A-Z in lower case; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def row_key() -> Column:
    """A key of a row's id and text. Equal rows share it, and so share their matches."""
    return F.xxhash64("doc_id", "text")


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, phrase): each item's windows as word lists; a shorter item is one window."""
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return listed.select("item_id", F.explode(F.transform(
        starts, lambda at: F.slice("words", at, window))).alias("phrase")).distinct()


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, pos, term_id): every place in ``docs`` of the terms (term, term_id)."""
    places = docs.select(row_key().alias("key"), F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return places.join(terms, "term").select("key", "pos", "term_id")


def phrase_matches(index: DataFrame, terms: DataFrame, slack: int = 0) -> DataFrame:
    """(phrase_id, key, start, size, exact) for every place where a phrase occurs in the indexed texts.

    ``terms`` has a phrase's words: phrase_id, size, place, term_id. With ``slack``, each other
    word may stand up to that many places off its own, counted from the rarest word; ``exact``
    tells whether all words stand in their own places.
    """
    counts = index.groupBy("term_id").agg(F.count("*").alias("count"))
    rarest = Window.partitionBy("phrase_id").orderBy("count", "place")
    # A phrase with a term that no text holds cannot occur, and loses that term's row here.
    ranked = (terms.join(counts, "term_id").withColumn("rank", F.row_number().over(rarest))
              .withColumn("held", F.count("*").over(Window.partitionBy("phrase_id"))))
    ranked = stored(ranked.where(F.col("held") == F.col("size")).drop("held", "count"), "phrase-terms")
    found = (index.join(ranked.where("rank = 1"), "term_id")
             .select("phrase_id", "size", "key", (F.col("pos") - F.col("place")).alias("start"), F.lit(True).alias("exact")))
    if not slack:
        found = found.where(F.col("start") >= 0)
    for first, last in ((2, 2), (3, None)):
        needed = ranked.where(F.col("rank") >= first)
        if last:
            needed = needed.where(F.col("rank") <= last)
        wanted = found.join(needed.drop("size"), "phrase_id")
        at = F.col("start") + F.col("place")
        wanted = wanted.withColumn("pos", F.explode(F.sequence(at - slack, at + slack)) if slack else at)
        total = F.col("size") - (first - 1) if last is None else F.lit(last - first + 1)
        # A word counts once for each of its places, however often it stands nearby.
        near = (wanted.join(index, ["key", "pos", "term_id"]).groupBy("phrase_id", "size", "key", "start", "place")
                .agg(F.max(F.col("exact") & (F.col("pos") == at)).alias("exact")))
        met = (near.groupBy("phrase_id", "size", "key", "start").agg(F.count("*").alias("met"), F.min("exact").alias("exact"))
               .where(F.col("met") == total).drop("met"))
        found = met.unionByName(found.where(F.col("size") < first))
    return found.distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """(key, n_hit, items, near_items): per text with matches, the words inside exact ones and the items matched.

    ``near_items`` are the items with proximity matches only: see :func:`phrase_matches`. Both lists are sorted text.
    """
    owned = phrases(items, window)
    listed = stored(owned.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    vocabulary = stored(listed.select(F.explode("phrase").alias("term")).distinct()
                        .withColumn("term_id", F.monotonically_increasing_id()), "terms")
    places = listed.select("phrase_id", F.size("phrase").alias("size"), F.posexplode("phrase").alias("place", "term"))
    index = stored(positional_index(docs, vocabulary), "postings")
    found = stored(phrase_matches(index, places.join(vocabulary, "term").drop("term"), slack), "phrase-matches")
    hit = found.where("exact").select("key", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("pos"))
    hits = hit.distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    ids = owned.join(listed, "phrase").select("phrase_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"))
    matched = found.select("key", "phrase_id", "exact").join(ids, "phrase_id").groupBy("key", "item").agg(F.max("exact").alias("exact"))
    lists = matched.groupBy("key").agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
                                       F.sort_array(F.collect_list(F.when(~F.col("exact"), F.col("item")))).alias("near_items"))
    return lists.join(hits, "key", "left").select("key", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items", "near_items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's overlap with the benchmark: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items.

    The last counts items of which a window occurs only with words up to NEAR places off their own.
    Null and empty texts have no words. Repeated rows each return their own row.
    """
    docs = read_table(spark, data_dir, "documents")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"), slack=NEAR)
    counted = docs.select("doc_id", row_key().alias("key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce(F.size("near_items"), F.lit(0)).cast("long").alias("n_near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, all columns kept."""
    found = contamination(docs, items).select(F.col("key").alias("found"))
    held = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return held.join(found, held["key"] == found["found"], "left_anti").select("doc.*")
