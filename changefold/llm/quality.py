"""Document quality filtering by perplexity under a per-language Kneser-Ney model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, lit, log, percentile

from changefold.llm import kneser_ney
from changefold.llm.staging import select_id_and_bytes, staging, materialize
from changefold.operators.keyed import broadcast_if_small


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    margin: float = 2.0,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Score every document and mark it as kept if its perplexity is within its language's threshold.

    ``trusted_ids`` holds the ``doc_id`` of known high-quality documents. The model is trained on their deduplicated
    texts without pruning rare n-grams, and scores out-of-vocabulary words below all known words. The threshold is
    ``margin`` times the ``quantile`` of the perplexities of all trusted documents in the language. These perplexities
    are cross-validated, because a model greatly underestimates perplexity on its own training data.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each input row. Null or blank text is
    rejected. A null language is treated as a separate language. Rows whose language has too little trusted text, and
    rows with a null id, are kept with a null threshold or perplexity. Rows with the same id and language share a score.
    """
    language = coalesce(col(lang_column).cast("string"), lit("")).alias("lang")
    texts = select_id_and_bytes(
        docs, id_column, text_column, language, col(lang_column).alias("given_lang")
    )
    trusted_ids = trusted_ids.select("doc_id")
    trusted_ids = broadcast_if_small(trusted_ids, trusted_ids.count())
    with staging(docs.sparkSession, "quality") as stage:
        training_texts = stage(
            texts.join(trusted_ids, "doc_id", "left_semi")
            .select("lang", "text")
            .distinct()
        )
        model = kneser_ney.train(training_texts, stage, order)
        log_probs = kneser_ney.compute_log_probabilities(
            model, texts.where("doc_id is not null"), stage
        )
        scores = kneser_ney.aggregate_document_perplexities(log_probs).withColumn(
            "perplexity", F.round("perplexity", 3)
        )
        held_out = log_probs.where("n_words > 0 and held_out is not null").join(
            trusted_ids, "doc_id", "left_semi"
        )
        held_out = held_out.selectExpr(
            "lang", "copies", "round(exp(-held_out / n_tokens), 3) as perplexity"
        )

        # Rounding in log space keeps cardinality low, so the exact quantile needs little memory.
        quantile_value = exp(
            percentile(F.round(log("perplexity"), 3), quantile, col("copies"))
        )
        thresholds = stage(
            held_out.groupBy("lang").agg(
                F.round(quantile_value * margin, 3).alias("threshold")
            )
        )

        has_words = (
            col("text").cast("string").rlike(r"[^\x20\x09-\x0D]").alias("has_words")
        )
        scored_docs = texts.select("doc_id", "lang", "given_lang", has_words).join(
            scores, ["doc_id", "lang"], "left"
        )
        # Safe to broadcast: there is at most one threshold per language in the model.
        scored_docs = scored_docs.join(broadcast(thresholds), "lang", "left")
        kept_expr = "has_words and coalesce(perplexity <= threshold, true) as kept"
        return materialize(
            scored_docs.selectExpr(
                "doc_id", "given_lang as lang", "perplexity", "threshold", kept_expr
            ),
            "quality",
        )
