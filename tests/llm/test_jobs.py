"""Tests for the built-in jobs and the corpus pipeline on the sample tables."""

import base64
import hashlib
import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import lit

import corpus_pipeline
from changefold.llm import jobs
from changefold.llm.pii_patterns import PATTERN_KINDS
from changefold.llm.staging import materialize
from changefold.session import create_local_df
from tests.comparing import assert_rows, assert_same_table
from tests.llm.corpora import collect_by_id, make_random_text
from tests.llm.test_minhash import reference_clusters
from tests.llm.test_pii import reference_spans
from tests.llm.test_repeats import reference_substring_dedup


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, sample):
    return (
        jobs.read_corpus_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.near_duplicate_embeddings,
        jobs.benchmark_contamination,
    ],
)
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        assert_same_table(
            job(spark, sample), conn.sql(jobs.get_reference_sql(job)).to_arrow_table()
        )


def test_substring_dedup_matches_brute_force(spark, sample, texts):
    expected = [
        (*counts, sha256(deduplicated))
        for *counts, deduplicated in reference_substring_dedup(texts, 50)
    ]
    assert_rows(jobs.seen_strings(spark, sample), expected)


def test_near_duplicate_documents_match_brute_force(spark, sample, texts):
    assert_rows(
        jobs.near_duplicate_documents(spark, sample), reference_clusters(texts, 2)
    )


def test_all_pages_round_trip_through_archives(spark, sample):
    payloads = {
        row.page_id: row.html.encode()
        for row in jobs.read_corpus_table(spark, sample, "pages").collect()
    }
    digests = {
        page_id: base64.b32encode(hashlib.sha1(data).digest()).decode()
        for page_id, data in payloads.items()
    }
    expected = [
        (page_id, len(payload), digests[page_id])
        for page_id, payload in payloads.items()
    ]
    assert_rows(
        jobs.archived_pages(spark, sample).drop("record_type", "refers_to"), expected
    )


def test_token_digests_match_reference_tokenizer(spark, sample, texts, library):
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4")),
                sha256(library.decode(ids, False).encode()),
            )
        )
    assert_rows(jobs.token_round_trip(spark, sample), expected)


def test_pii_job_matches_reference_pattern_spans(spark, sample, texts):
    actual = collect_by_id(jobs.personal_data(spark, sample))
    for doc_id, text in texts:
        spans = reference_spans(text)
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            sha256(",".join(serialized).encode()),
        )
        assert [
            span
            for span in actual[doc_id].spans.split(",")
            if span.startswith(PATTERN_KINDS)
        ] == serialized


def test_each_stage_processes_injected_rows(spark, sample, library):
    docs = jobs.read_corpus_table(spark, sample, "documents")
    trusted_docs = docs.join(jobs.read_trusted_ids(spark, sample), "doc_id").where(
        "lang = 'en' and n_chars > 1500"
    )
    unseen_texts = [
        " ".join(row.text.split()[::-1])
        for row in trusted_docs.where("text not rlike '[0-9]'")
        .orderBy("doc_id")
        .take(4)
    ]
    benchmark_text = jobs.read_corpus_table(spark, sample, "benchmark").first().text
    # Synthetic rows: low-quality text, a near duplicate, benchmark contamination and an email address.
    injected_texts = {
        -1: "BUY!! NOW!! " * 50,
        -2: None,
        -3: f"{unseen_texts[0]} again",
        -4: unseen_texts[0],
        -5: f"{unseen_texts[1]} {benchmark_text}",
        -6: f"{unseen_texts[2]} someone@example.org",
        None: unseen_texts[3] * 50,
    }
    rows = [(doc_id, text, "en", None, None) for doc_id, text in injected_texts.items()]
    docs = docs.union(create_local_df(spark, rows + rows[3:4], docs.schema)).withColumn(
        "kept", lit("clash")
    )

    rows_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage_fn(spark, docs, sample), name)
        rows_by_stage[name] = (
            docs.where("doc_id < 0 or doc_id is null").orderBy("doc_id").collect()
        )
    retained_ids = [[row.doc_id for row in rows] for rows in rows_by_stage.values()]
    assert retained_ids == [
        [None, -6, -5, -4, -4, -3],
        [None, -6, -5, -4],
        *[[None, -6, -4]] * 3,
    ]
    redacted = f"{unseen_texts[2]} <EMAIL>"
    assert (
        rows_by_stage["pii_redaction"][1].text,
        rows_by_stage["pii_redaction"][1].n_chars,
    ) == (redacted, len(redacted))
    assert rows_by_stage["bpe_encoding"][1].token_ids == library.encode(redacted).ids


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", [-1, -2, -3]),
        ("minhash_near_dedup", [-4, -5]),
        ("benchmark_decontamination", [-7]),
        ("pii_redaction", []),
        ("bpe_encoding", []),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, sample, name, dropped):
    benchmark_text = jobs.read_corpus_table(spark, sample, "benchmark").first().text
    # Synthetic (doc_id, text) rows; the remaining columns are null.
    rows = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "to a@b.org"),
        (-5, "to a@b.org"),
        (-5, "to a@b.org"),
    ]
    rows += [
        (-6, make_random_text("long", 50_000).replace("w", "é")),
        (-7, benchmark_text),
        (None, None),
        (None, "\x00\U0001f600"),
    ]
    schema = jobs.read_corpus_table(spark, sample, "documents").schema
    conflicting_columns = (
        "id",
        "row",
        "kept",
        "digest",
        "words",
        "hash",
        "spans",
        "perplexity",
        "token_ids",
        "count",
    )
    docs = create_local_df(spark, [(*row, None, None, None) for row in rows], schema)
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, lit("clash")))

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample)
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        doc_id for doc_id, _ in rows
    ) - Counter(dropped)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes


def test_pipeline_runs_on_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        jobs.read_corpus_table(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens.columns, tokens.collect()) == (
        ["doc_id", "n_tokens", "token_ids"],
        [],
    )
