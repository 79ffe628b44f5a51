"""Word statistics over free-text review comments."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.scalars import NUMBER_TYPE, pct
from souk.operators.filters import in_range
from souk.sources.catalog import computed_once

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Complaint topics: how many, and how many words each one shows.
TOPICS, WORDS_SHOWN = 6, 8
# How much more common a word of praise is in high-scored reviews, and the share
# of low-scored ones from which a word is too common to tell anything.
PRAISE, COMMON = 2.0, 0.6
# In how many low-scored reviews a word must occur, and how many words are used at most.
MIN_REVIEWS, VOCABULARY = 3, 5_000
# Parts that the comments are dealt into; a fixed number keeps results equal.
PARTITIONS = 64


def review_word_counts(reviews_raw: DataFrame) -> DataFrame:
    """Word occurrences and reviews containing each word, per review score.

    Words are cut first and lower-cased afterwards, so a character whose
    lower case is longer cannot split a word.  Each raw row is counted on
    its own, repeats included: words are counted per row first, then summed.
    """
    score = F.col("review_score").try_cast(NUMBER_TYPE)
    valid = reviews_raw.where(
        F.col("review_comment_message").isNotNull() & in_range("review_score", 1, 5)
    ).select(
        F.monotonically_increasing_id().alias("_row"),
        score.cast("int").alias("score"),
        F.regexp_extract_all("review_comment_message", F.lit(f"({WORD_PATTERN})"), 1).alias("_words"),
    )
    words = valid.select("_row", "score", F.explode("_words").alias("_w")).select(
        "_row", "score", F.lower("_w").alias("word")
    )
    per_row = words.groupBy("_row", "score", "word").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("score", "word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )


def complaint_topics(reviews_raw: DataFrame, topics: int = TOPICS, seed: int = 7) -> DataFrame:
    """What the comments of low-scored reviews are about, the most frequent topic first.

    Words of praise, far more common in reviews scored 4 or 5 than in those
    scored 1 or 2, and words that most comments hold are left out; this needs no
    word list of any language.  Latent Dirichlet allocation then groups the words
    that occur together, and a comment counts for the topic it is mostly about.

    Returns ``topic`` (from 1), ``reviews``, ``share_pct`` of all low-scored
    reviews with such a word, ``words`` (the most telling first: frequent here
    and rare in other topics) and ``example``, a comment that is about little
    else.  The same rows and seed give the same topics, however they are stored.
    """
    score = F.col("review_score").try_cast(NUMBER_TYPE)
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(f"({WORD_PATTERN})"), 1), F.lower))
    texts = reviews_raw.where(in_range("review_score", 1, 5) & (score != 3)).select(
        (score <= 2).alias("low"), F.col("review_comment_message").alias("comment"), F.filter(words, lambda w: F.length(w) > 2).alias("words")
    )
    seen = texts.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("low").alias("bad"), F.count_if(~F.col("low")).alias("good")
    )
    totals = texts.where("size(words) > 0").agg(F.count_if("low").alias("all_bad"), F.count_if(~F.col("low")).alias("all_good")).first()
    share = (F.col("bad") + 1) / (totals["all_bad"] + 1)
    telling = (share <= COMMON) & (share * PRAISE > (F.col("good") + 1) / (totals["all_good"] + 1))
    # Sorted and cut off, so that the vocabulary has a bounded size.
    vocabulary = [r["word"] for r in seen.where(telling & (F.col("bad") >= MIN_REVIEWS)).orderBy(F.desc("bad"), "word").limit(VOCABULARY).collect()]
    spark = reviews_raw.sparkSession
    result = "topic int, reviews bigint, share_pct decimal(38,2), words array<string>, example string"
    if not vocabulary:
        return spark.createDataFrame([], result)
    # The model starts from random values per partition: rows are dealt and sorted by content.
    low = texts.where("low AND size(words) > 0").select("comment", "words")
    dealt = computed_once(low.repartition(PARTITIONS, F.xxhash64("comment")).sortWithinPartitions("comment"))
    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features").transform(dealt)
    counted = counted.where(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, b: a + b) > 0)
    model = LDA(k=topics, seed=seed, maxIter=40, optimizer="online", subsamplingRate=1.0, optimizeDocConcentration=True).fit(counted)

    weights = model.topicsMatrix().toArray()  # words x topics
    share = weights / weights.sum(axis=0)
    telling_most = share * np.log(share / share.mean(axis=1, keepdims=True))
    top = [[vocabulary[w] for w in np.argsort(-telling_most[:, k], kind="stable")[:WORDS_SHOWN]] for k in range(topics)]
    mix = vector_to_array("topicDistribution")
    most = model.transform(counted).select("comment", F.array_max(mix).alias("part"), (F.array_position(mix, F.array_max(mix)) - 1).alias("k"))
    example = F.max(F.struct(F.round("part", 6), F.col("comment").alias("comment")))["comment"].alias("example")
    sizes = most.groupBy("k").agg(F.count(F.lit(1)).alias("reviews"), example)
    named = spark.createDataFrame(list(enumerate(top)), "k bigint, words array<string>")
    place = F.row_number().over(Window.orderBy(F.desc("reviews"), "k")).cast("int")  # one row per topic
    total = F.sum("reviews").over(Window.partitionBy())
    return sizes.join(named, "k").select(place.alias("topic"), "reviews", pct("reviews", total).alias("share_pct"), "words", "example")


REVIEW_WORD_COUNTS_SQL = rf"""
WITH valid AS (
    SELECT row_number() OVER () AS row_id, CAST(TRY_CAST(review_score AS DECIMAL(38,18)) AS INTEGER) AS score,
           review_comment_message AS message
    FROM reviews
    WHERE review_comment_message IS NOT NULL
      AND TRY_CAST(review_score AS DECIMAL(38,18)) = round(TRY_CAST(review_score AS DECIMAL(38,18)), 0)
      AND TRY_CAST(review_score AS DECIMAL(38,18)) BETWEEN 1 AND 5
), words AS (
    SELECT row_id, score, lower(unnest(regexp_extract_all(message, '{WORD_PATTERN}'))) AS word FROM valid
), per_row AS (
    SELECT row_id, score, word, count(*) AS n FROM words GROUP BY row_id, score, word
)
SELECT score, word, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS reviews FROM per_row GROUP BY score, word"""
