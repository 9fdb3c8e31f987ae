"""Cluster recall reasons into topics using spherical k-means on bag-of-words vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    when,
    xxhash64,
)

from lagline.functions.text import LETTERS_AND_DIGITS, distinct_words
from lagline.operators.execution import materialize_lookup, materialize
from lagline.operators.grouping import null_safe_join
from lagline.plans.feeds import Feeds
from lagline.plans.staging import RECALL_DATE

TOPICS = 16
# Feature hashing keeps topic vectors at a fixed size without dropping any words.
NUM_HASH_BUCKETS = 1 << 15
# Relative document frequency at which a word gets half weight; much rarer words are mostly names.
HALF_WEIGHT_SHARE = 0.002
# Boost the first sentence of a reason, since it states the defect and the rest is boilerplate.
OPENING_EMPHASIS = 4
WORDS_PER_NAME = 5

_REASON = "reason_for_recall"
_REASONS_PER_TASK = 4000


def distinct_reasons(recalls: DataFrame) -> DataFrame:
    """Deduplicate the reasons that contain a word and tokenize them into `terms`.

    Deduplication makes a recall event with many products count only once. Numbers, short words
    and stop words are kept only when a reason has no other terms.
    """
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    first_sentence = regexp_extract(_REASON, r"(?s)^.*?(?:\p{L}{2}[.;]\s|$)", 0)
    word_arrays = (
        distinct_words(text, r"\p{L}{3,}") for text in (_REASON, first_sentence)
    )
    reason_terms, leading_terms = (
        array_except(words, stop_words) for words in word_arrays
    )
    boosted_terms = concat(
        reason_terms, flatten(array_repeat(leading_terms, OPENING_EMPHASIS))
    )
    fallback_terms = distinct_words(_REASON, LETTERS_AND_DIGITS)
    reasons = (
        recalls.select(_REASON)
        .filter(col(_REASON).rlike(LETTERS_AND_DIGITS))
        .distinct()
    )
    terms = when(size("terms") > 0, col("terms")).otherwise(fallback_terms)
    return materialize(
        reasons.withColumn("terms", boosted_terms).withColumn("terms", terms)
    )


def hash_bucket_stats(reasons: DataFrame) -> tuple[np.ndarray, dict[int, str]]:
    """Return each hash bucket's summed document frequency and its most frequent word."""
    word_counts = (
        reasons.selectExpr("explode(array_distinct(terms)) AS word")
        .groupBy("word")
        .count()
    )
    # Matches the bucket index that `HashingTF` assigns to a numeric term.
    buckets = word_counts.groupBy(pmod(F.hash(xxhash64("word")), NUM_HASH_BUCKETS))
    rows = buckets.agg(F.sum("count"), expr("min(struct(-count, word)).word")).collect()
    doc_freqs = np.bincount(
        [bucket for bucket, _, _ in rows],
        [count for _, count, _ in rows],
        NUM_HASH_BUCKETS,
    )
    return doc_freqs, {bucket: word for bucket, _, word in rows}


def reason_vectors(reasons: DataFrame, relative_freqs: np.ndarray) -> DataFrame:
    """Vectorize reasons into `features`, weighted using each bucket's relative document frequency."""
    idf = np.log1p(
        np.divide(
            1, relative_freqs, out=np.zeros(NUM_HASH_BUCKETS), where=relative_freqs > 0
        )
    )
    weights = idf * relative_freqs / (relative_freqs + HALF_WEIGHT_SHARE)
    hashed = reasons.withColumn(
        "terms", expr("transform(terms, word -> xxhash64(word))")
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_BUCKETS
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    return materialize(
        scaler.transform(hasher.transform(hashed)).select(_REASON, "features")
    )


def cluster_reasons(
    reasons: DataFrame, num_reasons: int, num_topics: int, seed: int
) -> DataFrame:
    """Assign each reason a `topic_id` and that topic's highest-weighted `topic_words`."""
    doc_freqs, word_by_bucket = hash_bucket_stats(reasons)
    vectors = reason_vectors(reasons, doc_freqs / num_reasons)

    def build_topic_name(centroid: np.ndarray) -> str:
        top_buckets = np.argsort(-centroid.round(9), kind="stable")[:WORDS_PER_NAME]
        return ", ".join(
            word_by_bucket[bucket] for bucket in top_buckets if centroid[bucket] > 0
        )

    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = num_reasons // _REASONS_PER_TASK + 1
    partitioned = vectors.repartition(num_partitions, _REASON).sortWithinPartitions(
        _REASON
    )
    kmeans = KMeans(
        k=num_topics, seed=seed, distanceMeasure="cosine", tol=1e-4, maxIter=2**31 - 1
    )
    model = kmeans.fit(partitioned)
    topic_names = lit(
        [build_topic_name(centroid) for centroid in model.clusterCenters()]
    )
    return model.transform(vectors).select(
        _REASON,
        col("prediction").cast("bigint").alias("topic_id"),
        get(topic_names, "prediction").alias("topic_words"),
    )


def recall_reason_topics(
    spark: SparkSession, data_dir: str, num_topics: int = TOPICS, seed: int = 0
) -> DataFrame:
    """Assign each recall to a topic learned from the reasons, such as allergens or foreign matter.

    The topic is null only when the recall's reason contains no letters or digits.
    """
    recalls = (
        Feeds(spark, data_dir).recalls().select("recall_number", RECALL_DATE, _REASON)
    )
    reasons = distinct_reasons(recalls)
    if not (num_reasons := reasons.count()):
        return recalls.selectExpr(
            "*", "bigint(NULL) AS topic_id", "string(NULL) AS topic_words"
        )
    assignments = cluster_reasons(reasons, num_reasons, num_topics, seed)
    return null_safe_join(recalls, materialize_lookup(assignments), [_REASON], "left")
