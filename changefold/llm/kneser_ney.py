"""Per-language interpolated modified Kneser-Ney language models, trained and scored using joins.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques" (1998):

    p(w | h) = (count(h w) - discount) / count(h) + backoff(h) * p(w | h without its first token)

The base case is a uniform distribution over the language's training vocabulary plus one unknown token. An
out-of-vocabulary word gets only that uniform probability, scaled by the backoff weights.

The model is expressed additively to avoid sequential lookups. Each n-gram has a ``weight``: the log ratio of its
probability to its backoff estimate. An n-gram used as a history also has a log backoff weight. A text's log
probability is then the sum of the weights of all its n-grams, so shards can compute partial sums independently.

Weights are never persisted because they would take more disk space than the corpus. Training stores only the state
shared across shards: discounts, and unigram and bigram counts. Scoring co-partitions the training and query n-grams,
and each shard computes its weights locally. The n-grams are processed in a few passes (``waves``), and each pass's
n-grams are cleaned up before the next one starts.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    get,
    lit,
    nanvl,
    octet_length,
    xxhash64,
)

from changefold.llm.ngram_counts import (
    NUM_COUNT_BINS,
    NUM_VIEWS,
    ShardedCounter,
    filter_by_kind,
)
from changefold.llm.ngram_lookup import PassScorer
from changefold.llm.staging import Stage, staging, materialize, sum_text_bytes
from changefold.llm.vocabulary import CommonTokens
from changefold.session import shuffle_partitions

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NGRAMS_PER_SHARD = 600_000
_SLICE_BYTES = 1 << 28
_BYTES_PER_WORD = 6
_WAVE_BYTES = 1 << 26
_MOST_WAVES = 4
_MIN_SLICE_BYTES_PER_WEIGHT = 32


@dataclass(frozen=True)
class KneserNeyModel:
    """State needed to compute any pass's weights. Arrays are indexed by language and view (see ``ngram_counts``)."""

    order: int
    languages: tuple[str, ...]
    texts: DataFrame
    text_bytes: int
    common: Broadcast[CommonTokens]
    words_and_pairs: DataFrame
    tallies: dict[int, np.ndarray]
    """Counts of counts by n-gram length: the number of n-grams with a count of 1, 2, 3, 4 and 5+."""

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        estimates = [
            (0, *discounts(*counts[:4]))
            for views in self.tallies[length].tolist()
            for counts in views
        ]
        return np.array(estimates, float).reshape(-1, NUM_VIEWS, 4)

    def word_sizes(self) -> np.ndarray:
        """Return the total unigram count and the out-of-vocabulary probability. Both are NaN for an empty fold."""
        unigrams = self.tallies[1]
        bigrams = self.tallies[2].sum(axis=2)
        total = np.where(bigrams, bigrams, np.nan)
        discount_mass = (unigrams * self.discounts(1)[..., [1, 2, 3, 3, 3]]).sum(axis=2)
        return np.stack([total, discount_mass / total / (unigrams.sum(axis=2) + 1)])

    def weight_count(self) -> int:
        """Estimate the number of weights across all passes: one per n-gram and one per history."""
        return sum(
            int(counts[:, 0].sum()) * (1 + (length < self.order))
            for length, counts in self.tallies.items()
        )

    def counts(self, counter: ShardedCounter) -> DataFrame:
        """Return the sharded n-gram counts needed to compute the weights for one pass."""
        stored_counts = counter.dealt(self.words_and_pairs)
        return (
            stored_counts.union(counter.occurrences(self.texts))
            if self.order > 2
            else stored_counts
        )


def train(texts: DataFrame, keep: Stage, order: int = 3) -> KneserNeyModel:
    """Train one model per ``lang`` on binary ``text``. Both columns must be non-null. ``keep`` persists the counts.

    ``texts`` is re-read on every training and scoring pass, so it must not change while the model is in use.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    spark = texts.sparkSession
    texts = texts.select("lang", "text", _text_digest())
    bytes_by_language = dict(
        texts.groupBy("lang").agg(F.sum(octet_length("text"))).collect()
    )
    languages = tuple(sorted(bytes_by_language))
    total_bytes = sum(bytes_by_language.values())
    common_tokens = spark.sparkContext.broadcast(
        CommonTokens.of(texts, languages, total_bytes)
    )
    counter = ShardedCounter(
        _choose_shard_count(spark, total_bytes, _NGRAMS_PER_SHARD),
        order,
        languages,
        common_tokens,
    )
    with staging(spark, "kneser-ney") as stage:
        higher_order_counts = stage(counter.tallied(counter.occurrences(texts)))
        lower_order_counts = keep(counter.words_and_pairs(higher_order_counts))
        counts_of_counts = _tallies(
            higher_order_counts.union(lower_order_counts), order, len(languages)
        )
    return KneserNeyModel(
        order,
        languages,
        texts,
        total_bytes,
        common_tokens,
        lower_order_counts,
        counts_of_counts,
    )


def _text_digest() -> Column:
    """Hash the text to identify distinct values. The lowest bit determines the text's fold."""
    return xxhash64("text").alias("digest")


def _choose_pass_count(text_bytes: int) -> int:
    """Choose the number of passes from the input size, capped because each pass rescans all the text."""
    return min(max(math.ceil(text_bytes / _WAVE_BYTES), 1), _MOST_WAVES)


def _choose_shard_count(
    spark: SparkSession, training_bytes: int, shard_grams: int, waves: int = 1
) -> int:
    required_shards = math.ceil(training_bytes / _BYTES_PER_WORD / shard_grams / waves)
    return max(required_shards, min(shuffle_partitions(spark), 16))


def _tallies(
    counts_df: DataFrame, order: int, num_languages: int
) -> dict[int, np.ndarray]:
    histogram = np.zeros(order * num_languages * NUM_VIEWS * NUM_COUNT_BINS, np.int64)
    for bucket, count in (
        filter_by_kind(counts_df, "tallies")
        .groupBy("bucket")
        .agg(F.sum("tally"))
        .collect()
    ):
        histogram[bucket] = count
    return dict(
        enumerate(
            histogram.reshape(order, num_languages, NUM_VIEWS, NUM_COUNT_BINS)[..., 1:],
            1,
        )
    )


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    histogram = (n1, n2, n3, n4)
    if not all(histogram):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = tuple(
        count - (count + 1) * scale * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    model: KneserNeyModel,
    texts: DataFrame,
    shard_grams: int = _NGRAMS_PER_SHARD,
    slice_bytes: int = _SLICE_BYTES,
    stage: Stage = lambda df: materialize(df, "kneser-ney-scores"),
) -> DataFrame:
    """Compute per-document perplexity for the texts in the model's languages.

    See :func:`compute_log_probabilities` and :func:`aggregate_document_perplexities`.
    """
    return aggregate_document_perplexities(
        compute_log_probabilities(model, texts, stage, shard_grams, slice_bytes)
    )


def aggregate_document_perplexities(scores_df: DataFrame) -> DataFrame:
    """Aggregate ``n_words`` and per-token ``perplexity`` (including end tokens) by ``doc_id`` and ``lang``."""
    perplexity = exp(-F.sum("log_probability") / F.sum("n_tokens")).alias("perplexity")
    return scores_df.groupBy("doc_id", "lang").agg(
        F.sum("n_words").alias("n_words"), perplexity
    )


def compute_log_probabilities(
    model: KneserNeyModel,
    texts: DataFrame,
    keep: Stage,
    shard_grams: int = _NGRAMS_PER_SHARD,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Score each distinct (``doc_id``, ``lang``, ``text``) in the model's languages. ``keep`` persists the result.

    Each row has the number of ``copies`` and their total ``n_words``, ``n_tokens``, ``log_probability`` and
    ``held_out``. ``held_out`` is only meaningful for training texts, which are split into two folds: it is the log
    probability under a model trained on the other fold alone, or null if that fold is empty.

    The texts' n-grams, including unigrams, are joined by key with the model in shards of about ``shard_grams``.
    To avoid skew from frequent n-grams, the texts are also split into slices of about ``slice_bytes``, each with its
    own replica of the shards. Large models use larger slices so that the replicas never exceed the size of the
    texts.
    """
    spark = texts.sparkSession
    texts = texts.where(col("lang").isin(*model.languages)).select(
        "doc_id", "lang", "text", _text_digest()
    )
    total_bytes = sum_text_bytes(texts)
    num_weights = model.weight_count()
    num_passes = _choose_pass_count(max(total_bytes, model.text_bytes))
    partial_sums = []
    num_slices = max(
        math.ceil(
            total_bytes
            / max(
                slice_bytes,
                _MIN_SLICE_BYTES_PER_WEIGHT * num_weights * (num_passes > 1),
            )
        ),
        1,
    )
    num_shards = _choose_shard_count(spark, model.text_bytes, shard_grams, num_passes)
    discounts_by_length = {length: model.discounts(length) for length in model.tallies}
    language_idx = col("language").cast("int")
    oov_log_probs = np.log(model.word_sizes()[1]).ravel().tolist()

    def add_oov_baseline(weight_column: str, view: Column | int) -> Column:
        oov_log_prob = get(
            lit(oov_log_probs).cast("array<double>"),
            (NUM_VIEWS * language_idx + view).cast("int"),
        )
        return nanvl(col(weight_column) + col("n_tokens") * oov_log_prob, lit(None))

    with staging(spark, "kneser-ney-sums") as stage:
        for pass_idx in range(num_passes):
            counter = ShardedCounter(
                num_shards,
                model.order,
                model.languages,
                model.common,
                pass_idx,
                num_passes,
            )
            scorer = PassScorer(
                counter, num_slices, discounts_by_length, model.word_sizes()
            )
            partial_sums.append(stage(scorer.sums(texts, model.counts(counter))))
        by_text = reduce(DataFrame.union, partial_sums).groupBy(
            "doc_id", "language", "digest"
        )
        count_exprs = expr(f"count(*) div {num_passes} as copies"), expr(
            f"sum(n_words) div {num_passes} as n_words"
        )
        totals = by_text.agg(
            *count_exprs, *(F.sum(name).alias(name) for name in ("weight", "held_out"))
        )
        return keep(
            totals.withColumn("n_tokens", col("n_words") + col("copies")).select(
                "doc_id",
                get(
                    lit(list(model.languages)).cast("array<string>"), language_idx
                ).alias("lang"),
                "copies",
                "n_words",
                "n_tokens",
                add_oov_baseline("weight", 0).alias("log_probability"),
                add_oov_baseline("held_out", 2 - col("digest").bitwiseAND(1)).alias(
                    "held_out"
                ),
            )
        )
