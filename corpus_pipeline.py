"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last preserve
their input columns. Null text is treated as empty, and empty input produces empty output. Rows with a null id cannot
be scored or compared, so they pass through the filters and are redacted and encoded as usual. Rows that share an id
count as one document: a filter that rejects one of them drops them all, and deduplication keeps one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from changefold.llm.bpe import encode_documents
from changefold.llm.decontamination import drop_contaminated
from changefold.llm.jobs import read_corpus_table, read_trusted_ids, load_word_tokenizer
from changefold.llm.minhash import drop_near_duplicates
from changefold.llm.pii import redact_pii, train_pii_model
from changefold.llm.quality import classify_quality
from changefold.llm.staging import staging, materialize, exclude_ids


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those with far lower likelihood than the trusted ones under a model fit on ``docs``."""
    quality_df = classify_quality(docs, read_trusted_ids(spark, sf_dir))
    return exclude_ids(docs, "doc_id", quality_df.where("not kept"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        threshold=0.8,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present."""
    redacted_df = redact_pii(docs, train_pii_model(docs))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return encode_documents(docs, load_word_tokenizer())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_transform) = STAGES
    with staging(spark, "corpus-pipeline") as stage:
        for _, transform in upstream_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), final_name)
