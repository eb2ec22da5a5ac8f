"""Tests for the Kneser-Ney model against the textbook recursion, and the classifier against held-out labels."""

import math
import random
import string
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from changefold.llm import kneser_ney, parcels, vocabulary
from changefold.llm.jobs import read_corpus_table
from changefold.llm.quality import classify_quality
from changefold.llm.staging import staging
from changefold.session import create_local_df
from tests.llm.corpora import collect_by_id

SCHEMA = "doc_id long, lang string, text string"


def zipf_words(seed, count):
    """Generate Zipf-distributed synthetic words, with no word occurring three times in a row."""
    words = random.Random(seed).choices(
        [f"w{n}" for n in range(30)], [1 / (n + 1) for n in range(30)], k=count
    )
    return [
        word for i, word in enumerate(words) if words[max(i - 2, 0) : i] != [word, word]
    ]


def reference_perplexity(train_texts, words, order):
    def ngrams(text):
        padded = ["<s>"] * (order - 1) + text + ["</s>"]
        return [tuple(padded[i : i + order]) for i in range(len(text) + 1)]

    counts = {order: Counter(gram for text in train_texts for gram in ngrams(text))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        ngram_counts = counts[len(gram)]
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == gram[:-1]
        ]
        if not successor_counts:
            return probability(gram[1:])
        discounts = (
            0,
            *kneser_ney.discounts(
                *(list(ngram_counts.values()).count(count) for count in (1, 2, 3, 4))
            ),
        )
        backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
        return (
            ngram_counts[gram]
            - discounts[min(ngram_counts[gram], 3)]
            + backoff_mass * probability(gram[1:])
        ) / sum(successor_counts)

    return math.exp(
        -sum(math.log(probability(gram)) for gram in ngrams(words)) / (len(words) + 1)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 30, 15) == pytest.approx((0.5, 1.1, 2.0))
    assert (
        kneser_ney.discounts(100, 0, 3, 1)
        == kneser_ney.discounts(9, 1, 90, 1)
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(3, parcels.FAN_OUT), (4, parcels.FAN_OUT), (2, 3)]
)
def test_sharded_perplexities_match_reference(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)

    def make_docs(rows):
        doc_rows = [
            (doc_id, lang, " ".join(words)) for doc_id, (lang, words) in enumerate(rows)
        ]
        return create_local_df(spark, doc_rows, SCHEMA).withColumn(
            "text", col("text").cast("binary")
        )

    train_texts = {
        lang: [zipf_words(f"{lang}{n}", 150) for n in range(12)]
        for lang in ("aa", "bb")
    }
    test_rows = [
        ("aa", zipf_words(1, 60)),
        ("bb", zipf_words(1, 60)),
        ("aa", train_texts["aa"][0]),
        ("bb", []),
    ]
    test_rows.append(("bb", ["w1", "unknown", "w0", "w0"]))
    with staging(spark, "test") as stage:
        model = kneser_ney.train(
            make_docs(
                (lang, text) for lang in train_texts for text in train_texts[lang]
            ),
            stage,
            order,
        )
        scores = collect_by_id(
            kneser_ney.compute_perplexities(
                model, make_docs(test_rows), shard_grams=200, slice_bytes=300
            )
        )
    for doc_id, (lang, words) in enumerate(test_rows):
        expected = pytest.approx(
            reference_perplexity(train_texts[lang], words, order), rel=1e-5
        )
        assert tuple(scores[doc_id]) == (doc_id, lang, len(words), expected)


def test_large_vocabulary_distinguishes_known_from_unseen_words(spark):
    def make_docs(texts):
        rows = [(doc_id, "aa", " ".join(words)) for doc_id, words in enumerate(texts)]
        return create_local_df(spark, rows, SCHEMA).withColumn(
            "text", col("text").cast("binary")
        )

    train_texts = [
        [f"w{n}" for n in range(20_000)],
        [f"w{n}" for n in reversed(range(20_001))],
    ]
    test_texts = [["w19998", "w19999"], ["w20000"], ["w20001"]]
    with staging(spark, "test") as stage:
        scores = collect_by_id(
            kneser_ney.compute_perplexities(
                kneser_ney.train(make_docs(train_texts), stage), make_docs(test_texts)
            )
        )
    for doc_id, words in enumerate(test_texts):
        assert scores[doc_id].perplexity == pytest.approx(
            reference_perplexity(train_texts, words, 3), rel=1e-5
        )


def test_rejects_gibberish_and_wrong_language_text(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    docs = docs.select("doc_id", "lang", "text")
    trusted = labels.where("quality = 1")
    rng = random.Random(0)
    # Synthetic negatives: random lowercase words, and high-quality German and French documents labeled as English.
    negative_texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200))
        for _ in range(5)
    ]
    for lang in ("de", "fr"):
        # Exclude documents that quote English boilerplate, since they are partly English.
        non_english_docs = docs.where(
            f"lang = '{lang}' and text not like '% the %'"
        ).join(trusted, "doc_id", "left_semi")
        negative_texts += [
            row.text for row in non_english_docs.orderBy("doc_id").take(5)
        ]
    injected_docs = create_local_df(
        spark, [(-1 - n, "en", text) for n, text in enumerate(negative_texts)], SCHEMA
    )
    predictions = (
        classify_quality(docs.union(injected_docs), trusted)
        .where("doc_id < 0")
        .collect()
    )
    assert [row.kept for row in predictions] == [False] * 15, predictions


def test_classifies_edge_case_rows(spark):
    trusted_rows = [
        (n, ["aa", None][n % 2], " ".join(zipf_words(n, 100))) for n in range(80)
    ]
    # Synthetic negatives: all-caps spam and a single repeated word.
    negative_rows = [
        (100, "aa", "BUY!! NOW!! " * 30),
        (101, None, "w0 " * 100),
        (102, "aa", None),
        (103, "zz", " \n"),
    ]
    unscored_rows = [(200, "zz", "another tongue"), (None, "aa", "BUY!! NOW!!")]
    rows = [
        *trusted_rows,
        *trusted_rows[:2],
        *negative_rows,
        *unscored_rows,
        (300, "aa", " ".join(zipf_words("long", 200_000))),
    ]
    docs = create_local_df(spark, rows, SCHEMA).withColumns(
        {"perplexity": lit("clash"), "kept": lit("clash")}
    )
    predictions = classify_quality(docs, spark.range(80).toDF("doc_id")).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if not row.kept} == {100, 101, 102, 103}
    assert {row.doc_id for row in predictions if row.perplexity is None} == {
        103,
        200,
        None,
    }
    assert len({row.threshold for row in predictions}) == 3


@pytest.mark.parametrize("rows", [[], [(1, "aa", "some text")]])
def test_keeps_all_rows_when_no_documents_are_trusted(spark, rows):
    predictions = classify_quality(
        create_local_df(spark, rows, SCHEMA), spark.range(0).toDF("doc_id")
    )
    assert [row.kept for row in predictions.collect()] == [True] * len(rows)


def test_model_and_threshold_use_all_trusted_documents(spark):
    trusted = [zipf_words(n, 40) + [f"rare{n}"] * (n % 2) for n in range(16)]
    texts = [*trusted, ["rare1", "rare7", "w0", "rare15"]]
    docs = create_local_df(
        spark, [(n, "aa", " ".join(words)) for n, words in enumerate(texts)], SCHEMA
    )
    predictions = collect_by_id(
        classify_quality(docs, spark.range(16).toDF("doc_id"), quantile=0.5)
    )
    for doc_id, words in enumerate(texts):
        assert predictions[doc_id].perplexity == pytest.approx(
            reference_perplexity(trusted, words, 3), rel=1e-3
        )

    fold_by_id = dict(
        docs.selectExpr("doc_id", "pmod(xxhash64(binary(text)), 2)").collect()
    )
    train_splits = [
        [words for n, words in enumerate(trusted) if fold_by_id[n] != fold]
        for fold in (0, 1)
    ]
    held_out_scores = sorted(
        reference_perplexity(train_splits[fold_by_id[n]], words, 3)
        for n, words in enumerate(trusted)
    )
    assert predictions[0].threshold == pytest.approx(
        2 * math.sqrt(held_out_scores[7] * held_out_scores[8]), rel=1e-3
    )


def test_multi_pass_scoring_preserves_perplexities(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_WAVE_BYTES", 1)
    monkeypatch.setattr(kneser_ney, "_MOST_WAVES", 3)
    texts = [*(zipf_words(n, 150) for n in range(9)), [], ["unknown"]]
    docs = create_local_df(
        spark, [(n, "aa", " ".join(words)) for n, words in enumerate(texts)], SCHEMA
    )
    docs = docs.withColumn("text", col("text").cast("binary"))
    with staging(spark, "test") as stage:
        scores = collect_by_id(
            kneser_ney.compute_perplexities(
                kneser_ney.train(docs.where("doc_id < 8"), stage), docs, stage=stage
            )
        )
    for doc_id, words in enumerate(texts):
        expected = pytest.approx(reference_perplexity(texts[:8], words, 3), rel=1e-5)
        assert tuple(scores[doc_id]) == (doc_id, "aa", len(words), expected)


def test_write_amplification_is_bounded(spark, monkeypatch):
    file_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_sizes(writer, path, **options):
        original_write(writer, path, **options)
        file_sizes.extend(
            file.stat().st_size for file in Path(urlparse(path).path).glob("*.parquet")
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    # Synthetic texts in which most trigrams occur only once.
    texts = [
        " ".join(random.Random(n).choices([f"w{n}" for n in range(100)], k=2000))
        for n in range(100)
    ]
    docs = create_local_df(
        spark, [(n, "aa", text) for n, text in enumerate(texts)], SCHEMA
    )
    assert (
        classify_quality(docs, spark.range(100).toDF("doc_id"))
        .where("perplexity <= threshold")
        .count()
        == 100
    )
    assert 0 < sum(file_sizes) < 1.5 * sum(map(len, texts))


def test_vocabulary_rank_limit_preserves_perplexities(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MOST_RANKS", 3)
    texts = [*(zipf_words(n, 150) for n in range(9)), [], ["w0", "unknown", "w29"]]
    docs = create_local_df(
        spark, [(n, "aa", " ".join(words)) for n, words in enumerate(texts)], SCHEMA
    )
    docs = docs.withColumn("text", col("text").cast("binary"))
    with staging(spark, "test") as stage:
        scores = collect_by_id(
            kneser_ney.compute_perplexities(
                kneser_ney.train(docs.where("doc_id < 8"), stage), docs, stage=stage
            )
        )
    for doc_id, words in enumerate(texts):
        assert scores[doc_id].perplexity == pytest.approx(
            reference_perplexity(texts[:8], words, 3), rel=1e-5
        )
