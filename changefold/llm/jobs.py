"""Predefined corpus jobs. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Jobs that transform text return counts and SHA-256 digests, so runs can be compared without transferring the text.
The underlying operators return the full text.
"""

import os
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    sha2,
    size,
    transform,
)

from changefold.files import escape_glob_path
from changefold.llm.bpe import round_trip
from changefold.llm.decontamination import find_benchmark_items
from changefold.llm.embedding_dedup import cluster_embeddings
from changefold.llm.minhash import cluster_near_duplicates
from changefold.llm.pii import find_pii, train_pii_model
from changefold.llm.pii_patterns import PATTERN_KINDS
from changefold.llm.quality import classify_quality
from changefold.llm.suffix_sort import remove_seen_strings
from changefold.llm.suffix_trees import remove_repeated_passages
from changefold.llm.tokenizer_files import Tokenizer, load_tokenizer
from changefold.llm.warc import read_archives, write_archives
from changefold.session import new_scratch_path


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB query for the job's expected output from ``sql/<job>.sql``, or None if there is none."""
    sql_file = files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document that is labelled high quality and not labelled toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1 and not toxic <=> 1")
        .select("doc_id")
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the lowercasing tokenizer with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that repeat in the corpus, and summarize the result per document."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def seen_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes found in an earlier document, and summarize the result per document."""
    deduped_df = remove_seen_strings(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=2, threshold=0.8).drop("n_rows")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.95, and count each vector's matches."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the benchmark items with at least 80% containment and report their top containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("items"), F.max("containment").alias("highest")
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items is not null as contaminated",
            "nvl(items, 0) as n_items",
            "nvl(highest, 0) as containment",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, its language threshold and its label."""
    return classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_trusted_ids(spark, data_dir),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    all_spans = format_spans(col("spans")).alias("spans")
    return find_pii(docs, train_pii_model(docs)).select(
        "doc_id", *map(count_spans, PATTERN_KINDS), digest, all_spans
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    tokenized_df = round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        load_word_tokenizer(tokenizer_dir),
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized_df.select("doc_id", "n_tokens", *digests)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files (in shared scratch space by default) and read back each record's metadata."""
    output_dir = archive_dir or new_scratch_path(spark, "warc")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
