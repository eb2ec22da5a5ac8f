"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import math
import re
import time
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.jobs import read_corpus_table
from changefold.llm.pii import (
    find_pii,
    predict_spans,
    redact_pii,
    redact_text,
    train_pii_model,
)
from changefold.llm.pii_examples import generate_synthetic_texts
from changefold.llm.pii_patterns import passes_luhn, find_pattern_spans
from changefold.llm.pii_segments import iter_cue_windows
from changefold.llm.semi_crf import Batch, Candidate, Example, SemiMarkovModel
from tests.comparing import assert_rows
from tests.llm.corpora import collect_by_id, make_documents_df

TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0001",
    "4111111111111111",
]
CANDIDATES = [
    Candidate(start, end, [f"s{start}", f"e{end}"])
    for start in range(5)
    for end in range(start + 1, 6)[:3]
]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_pii_model(
        read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    )


def reference_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_luhn():
    assert [passes_luhn(f"7992739871{digit}") for digit in range(10)] == [
        digit == 3 for digit in range(10)
    ]


def test_long_runs_take_linear_time(model):
    start_time = time.process_time()
    for text in ("a" * 300_000 + "@", "1" * 300_000, "+1" + "." * 300_000):
        assert redact_text(model, text) == text
    assert time.process_time() - start_time < 20


def test_cue_windows_buffer_only_nearby_tokens():
    text = "1 " + "word " * 16 + "2 " + "word " * 17 + "3 " + "word " * 10_000 + "4"
    windows = list(iter_cue_windows(text))
    assert [len(window) for window in windows] == [26, 17, 9]
    assert max(len(window.tokens) for window in windows) < 40


def random_model(seed):
    rng = np.random.default_rng(seed)
    feature_names = sorted({name for c in CANDIDATES for name in c.features})
    feature_rows = {name: row for row, name in enumerate(feature_names)}
    return SemiMarkovModel(
        3,
        feature_rows,
        rng.standard_normal((len(feature_rows), 2)),
        rng.standard_normal((3, 3)),
    )


def segmentations(start=0):
    if start == 5:
        yield []
    segments = [
        (c.start, c.end, label)
        for c in CANDIDATES
        for label in (0, 1, 2)
        if label or c.end == c.start + 1
    ]
    for segment in (segment for segment in segments if segment[0] == start):
        yield from ([segment, *rest] for rest in segmentations(segment[1]))


def score(model, segments):
    features = [
        (name, label)
        for start, end, label in segments
        if label
        for name in (f"s{start}", f"e{end}")
    ]
    emission_score = sum(
        model.weights[model.feature_rows[name], label - 1] for name, label in features
    )
    return emission_score + sum(
        model.transitions[pair]
        for pair in pairwise([0, *(label for *_, label in segments), 0])
    )


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_finds_highest_scoring_segmentation(seed):
    model = random_model(seed)
    best_score = max(score(model, segments) for segments in segmentations())
    entities = model.best_entities(5, CANDIDATES)
    [decoded] = [
        segments
        for segments in segmentations()
        if [segment for segment in segments if segment[2]] == entities
    ]
    assert score(model, decoded) == pytest.approx(best_score)


def test_gradients_match_finite_differences():
    model = random_model(0)
    gold_segments = [(0, 1, 0), (1, 3, 2), (3, 4, 1), (4, 5, 0)]

    def log_likelihood():
        return score(model, gold_segments) - math.log(
            sum(math.exp(score(model, segments)) for segments in segmentations())
        )

    gradients = model.gradients(
        Batch.of(model, [Example(5, CANDIDATES, {(1, 3): 2, (3, 4): 1})])
    )
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_exact_match_precision_and_recall_on_held_out_spans(model):
    n_correct = n_predicted = n_expected = 0
    for text, spans in generate_synthetic_texts(500, seed=99):
        predicted = predict_spans(model, text)
        n_correct = n_correct + len(set(predicted) & set(spans))
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(spans)
    assert n_correct / n_predicted > 0.95 and n_correct / n_expected > 0.95, (
        n_correct,
        n_predicted,
        n_expected,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Call us on (212) 555-0147 today.", "Call us on <PHONE> today."),
        ("She is jane [at] example [dot] org now", "She is <EMAIL> now"),
        ("His number is 219-09-9999, he said", "His number is <SSN>, he said"),
        ("use +1 (269) 555-0196 4111111111111111 then", "use <PHONE> <CARD> then"),
        ("Apache License, Version 2.0. On 2024-03-15 at 10:30, 1,250 came.", None),
    ],
)
def test_model_redacts_pii_missed_by_patterns_and_preserves_other_text(
    model, text, expected
):
    assert find_pattern_spans(text) == []
    assert redact_text(model, text) == (expected or text)


@pytest.mark.parametrize("prefix", ["", "In 2024, "])
def test_entities_without_a_digit_or_an_at_sign_are_redacted(spark, model, prefix):
    # These credentials and the email address are synthetic test data.
    cases = {
        "She is jane [at] example.org now": "She is <EMAIL> now",
        "use QmZtRkXbWvLpHsNcJdGfYaTe to log in": "use <SECRET> to log in",
        "The password: swordfish works": "The password: <SECRET> works",
        "My password is correcthorsebatterystaple.": "My password is <SECRET>.",
        'set ACCESS_TOKEN = "opensesame" there': 'set ACCESS_TOKEN = "<SECRET>" there',
        "The key to the secret garden is a token of trust, and the password is wrong.": None,
        "The AbstractSingletonProxyFactoryBean lacks internationalization and Rechtsschutzversicherung.": None,
        "More is available at example.org today.": None,
    }
    docs = make_documents_df(
        spark, [(doc_id, prefix + text) for doc_id, text in enumerate(cases)]
    )
    expected = [
        (doc_id, prefix + (redacted or text))
        for doc_id, (text, redacted) in enumerate(cases.items())
    ]
    assert_rows(redact_pii(docs, model), expected)


@pytest.mark.parametrize(
    "texts",
    [[], [None], [None, "", "to a@b.org", "to a@b.org", "a" * 100_000 + "@b.org"]],
)
def test_training_handles_edge_case_rows(spark, texts):
    trained_model = train_pii_model(
        make_documents_df(spark, list(enumerate(texts)), clashing=["excerpt"]),
        made_up=200,
    )
    assert redact_text(trained_model, "write to c@d.org") == "write to <EMAIL>"


def test_detection_and_redaction_handle_edge_case_rows(spark, model):
    long_text = "\U0001f600 word " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "to a@b.org"),
        (3, "to a@b.org"),
        (None, "x@10.0.0.1"),
        (4, long_text + "10.0.0.1"),
    ]
    docs = make_documents_df(spark, rows, clashing=["spans"])
    spans = {
        doc_id: [tuple(span) for span in row.spans]
        for doc_id, row in collect_by_id(find_pii(docs, model)).items()
    }
    assert spans == {
        1: [],
        2: [],
        3: [("email", 3, 10, True)],
        None: [("email", 0, 10, True), ("ip", 2, 10, True)],
        4: [("ip", 700_000, 700_008, True)],
    }
    redacted = [None, "", "to <EMAIL>", "to <EMAIL>", "<EMAIL>", long_text + "<IP>"]
    assert_rows(
        redact_pii(docs, model),
        [(doc_id, text, "clash") for (doc_id, _), text in zip(rows, redacted)],
    )
    assert find_pii(make_documents_df(spark, []), model).collect() == []
