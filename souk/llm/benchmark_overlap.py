"""Benchmark passages inside documents, by a prefix-filtered containment join.

An item's windows are its runs of ten words. A document can only hold a
window if it holds the window's rarest word next to the same neighbour, so
that pair is all that is joined (the prefix of a set that must be contained
whole). Rarity is counted over all documents. Position and length bounds then
say where the window would have to lie, and its words are compared there.

Documents are read once for the counts and once for the join, however many
items there are. A compact filter of the pairs picks the places worth a look,
and only the few words around such a place are joined, never a whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.storage import likely_among, read_table, stored, text_key

WINDOW = 10
# What separates words: all ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pieces(text: str | Column) -> Column:
    """Words of a text; the first and last may be empty."""
    return F.split(text, SEPARATORS)


def _ascii_lower(word: Column) -> Column:
    return F.translate(word, UPPER, LOWER)


def _n_words(pieces: str) -> Column:
    size = F.size(pieces)
    first, last = F.try_element_at(pieces, F.lit(1)), F.try_element_at(pieces, F.lit(-1))
    return F.when(F.col(pieces).isNull(), 0).otherwise(
        size - F.when(first == "", 1).otherwise(0) - F.when((size > 1) & (last == ""), 1).otherwise(0)
    )


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``words``: every run of ``window`` words, or the whole shorter item."""
    words = F.filter(_pieces(_ascii_lower(F.col("text"))), lambda w: w != "")
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words.alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        items.select("item_id", "all", F.explode(starts).alias("at"))
        .select("item_id", F.slice("all", F.col("at"), window).alias("words"))
        .distinct()
    )


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows of ``items`` occur in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``item_id``,
    ``begin`` (word number from 0) and ``size`` in words.
    """
    windows = stored(item_windows(items, window), "windows")

    # lower() is fast but also folds other letters; the exact comparison follows.
    vocabulary = windows.select(F.explode("words").alias("w")).select(F.lower("w").alias("token")).distinct()
    seen = docs.select(F.explode(_pieces("text")).alias("w")).select(F.lower("w").alias("token"))
    # Counted first, so that each task passes on a word once, not its every occurrence.
    counts = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n")).join(vocabulary, "token")
    spread = windows.select("item_id", "words", F.posexplode("words").alias("place", "w"))
    # A window with a word that no document has cannot occur anywhere.
    prefix = (
        spread.withColumn("token", F.lower("w")).join(counts, "token")
        .groupBy("item_id", "words")
        .agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("n", "token", "place")).alias("rare"))
        .where(F.col("found") == F.size("words"))
        .select("item_id", "words", F.size("words").alias("n_words"), "rare.place")
    )
    # The rarest word and the next one; the last word of a window goes with the one before.
    first = F.greatest(F.least("place", F.col("n_words") - 2), F.lit(0))
    prefix = prefix.withColumn("place", first).select(
        "item_id", F.array_join("words", " ").alias("phrase"), "n_words", "place", _pair("words", F.col("place")).alias("key")
    )
    prefix = stored(prefix, "prefix")
    found = _occurrences(docs, prefix.where("n_words > 1"), window)
    single = prefix.where("n_words = 1")
    return found if single.isEmpty() else found.union(_occurrences(docs, single, 1))


def _pair(words: str, at: Column) -> Column:
    """Hash of the word at ``at`` and the next one, if there is one."""
    return F.xxhash64(F.lower(F.get(words, at)), F.lower(F.get(words, at + 1)))


def _occurrences(docs: DataFrame, prefix: DataFrame, window: int) -> DataFrame:
    """Where the windows of ``prefix``, of at most ``window`` words, occur in ``docs``."""
    placed = docs.select("doc_id", text_key().alias("text_key"), _pieces("text").alias("pieces")).select(
        "doc_id", "text_key", "pieces", F.posexplode("pieces").alias("at", "w")
    )
    key = _pair("pieces", F.col("at")) if window > 1 else F.xxhash64(F.lower("w"), F.lit(None).cast("string"))
    # Only compiled expressions here: then no row with a whole text is built
    # for a word that doesn't match.
    likely = likely_among(placed.withColumn("key", key), F.col("key"), prefix.select("key"))
    before = F.least("at", F.lit(window - 1))
    places = likely.select(
        "doc_id", "text_key", "key", before.alias("before"),
        F.array_join(F.slice("pieces", F.col("at") - before + 1, before + window), " ").alias("around"),
        # Word numbers count from the first word, after an empty first piece.
        (F.col("at") - F.when(F.element_at("pieces", 1) == "", 1).otherwise(0)).alias("at"),
    )
    skipped = F.col("before") - F.col("place")
    there = F.slice(F.split("around", " "), F.greatest(skipped, F.lit(0)) + 1, F.col("n_words"))
    return (
        places.join(prefix, "key")
        .where((skipped >= 0) & (_ascii_lower(F.array_join(there, " ")) == F.col("phrase")))
        .select("doc_id", "text_key", "item_id", (F.col("at") - F.col("place")).alias("begin"), F.col("n_words").alias("size"))
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``text``) repeats ``items``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``n_items``, ``items_sha256`` (of the sorted, comma-joined
    item_ids), ``contaminated`` and ``hit_words``, the hit word numbers from 0
    in order. NULL and empty texts have no words. Repeated rows are all
    returned. An item without words has no windows; a NULL item_id counts as
    the empty string. Only ``A-Z`` are lower-cased.
    """
    docs = docs.select("doc_id", "text")
    per_doc = overlaps(docs, items, window).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.collect_set(F.struct("begin", "size")).alias("spans")
    )
    numbers = F.array_sort(
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["begin"] + s["size"] - 1))))
    )
    per_doc = per_doc.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "item_ids", numbers.alias("hit_words")
    )
    sized = docs.select("doc_id", text_key().alias("text_key"), _pieces("text").alias("pieces")).select(
        "doc_id", "text_key", _n_words("pieces").cast("long").alias("n_words")
    )
    found = sized.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    hit_words = F.coalesce("hit_words", F.array().cast("array<int>"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size(hit_words) > 0).alias("contaminated"),
        hit_words.alias("hit_words"),
    )


def without_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of ``items``."""
    hits = overlaps(docs.select("doc_id", "text"), items, window).select(F.struct("doc_id", "text_key").alias("hit")).distinct()
    # As one column each, so that no column of ``docs`` can be taken for another.
    same = F.col("doc.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.xxhash64("doc.text") == F.col("hit.text_key"))
    return docs.select(F.struct("*").alias("doc")).join(hits, same, "left_anti").select("doc.*")


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of all documents of ``folder`` with its benchmark items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("hit_words")
