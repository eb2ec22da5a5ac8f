"""Detect and redact personally identifiable information (PII) without a shuffle.

Regex patterns handle the simple cases. A semi-Markov CRF predicts the boundaries and kinds of additional spans, such as
local phone numbers, obfuscated addresses, secret keys and adjacent numbers. It never removes a pattern match.
"""

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from changefold.llm import semi_crf
from changefold.llm.batches import numbers
from changefold.llm.pii_examples import LabelledText, generate_synthetic_texts
from changefold.llm.pii_patterns import KINDS, Span, find_pattern_spans
from changefold.llm.pii_segments import CUE_PATTERN, MAX_ENTITY_TOKENS, iter_cue_windows
from changefold.llm.semi_crf import Example, SemiMarkovModel
from changefold.llm.staging import map_rows

FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_CONTEXT_CHARS, _LONGEST_EXAMPLE = 24, 400


def train_pii_model(
    docs_df: DataFrame,
    text_column: str = "text",
    sample_size: int = 2000,
    made_up: int = 1500,
) -> SemiMarkovModel:
    """Train on ``made_up`` synthetic texts and pattern-labelled excerpts from at most ``sample_size`` documents.

    Null and empty texts yield no excerpt, and excerpts are deduplicated. An empty input trains on synthetic texts only.
    """

    def extract_excerpts(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            text = row["text"].decode(errors="replace")
            for span in find_pattern_spans(text)[:1]:
                if span.end - span.start <= _LONGEST_EXAMPLE:
                    yield (
                        text[
                            max(span.start - _CONTEXT_CHARS, 0) : span.end
                            + _CONTEXT_CHARS
                        ],
                    )

    texts_df = docs_df.select(col(text_column).cast("binary").alias("text")).where(
        "text is not null"
    )
    sample_df = texts_df.where(
        pmod(xxhash64("text"), lit(max(texts_df.count(), 1))) < sample_size
    )
    excerpts_df = (
        map_rows(sample_df, extract_excerpts, "excerpt string")
        .distinct()
        .orderBy("excerpt")
    )
    excerpts = [row.excerpt for row in excerpts_df.take(sample_size)]
    return fit_pii_model(
        [
            *generate_synthetic_texts(made_up),
            *((text, find_pattern_spans(text)) for text in excerpts),
        ]
    )


def fit_pii_model(labelled_texts: Iterable[LabelledText]) -> SemiMarkovModel:
    """Fit the model to labelled texts, skipping any text with spans that overlap or are not candidate segments."""
    examples = []
    for text, spans in labelled_texts:
        labels = {(span.start, span.end): KINDS.index(span.kind) + 1 for span in spans}
        text_examples = []
        for window in iter_cue_windows(text):
            candidates = list(window.candidates())
            token_ranges = {
                window.place(start, end): (start, end) for start, end, _ in candidates
            }
            entities = {
                token_ranges[char_range]: label
                for char_range, label in labels.items()
                if char_range in token_ranges
            }
            text_examples.append(Example(len(window), candidates, entities))
        boundaries = [offset for char_range in sorted(labels) for offset in char_range]
        if boundaries == sorted(boundaries) and sum(
            len(example.entities) for example in text_examples
        ) == len(spans):
            examples += text_examples
    random.Random(0).shuffle(examples)
    return semi_crf.fit(examples, len(KINDS) + 1, MAX_ENTITY_TOKENS)


def predict_spans(model: SemiMarkovModel, text: str) -> list[Span]:
    """Return the entity spans from the highest-scoring segmentation of the full text."""
    return [
        Span(KINDS[label - 1], *window.place(start, end))
        for window in iter_cue_windows(text)
        for start, end, label in model.best_entities(len(window), window.candidates())
    ]


def detect_pii_spans(
    model: SemiMarkovModel, text: str
) -> list[tuple[str, int, int, bool]]:
    """Return the pattern matches and any model spans they do not fully cover, sorted by kind and start offset."""
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    model_spans = [
        span
        for span in predict_spans(model, text)
        if not covered[span.start : span.end].all()
    ]
    findings = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in model_spans
    ]
    return sorted(findings, key=lambda finding: (KINDS.index(finding[0]), *finding[1:]))


def redact_text(model: SemiMarkovModel, text: str) -> str:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        detect_pii_spans(model, text), key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _filter_texts_with_cues(texts: pa.Array) -> tuple[np.ndarray, Iterator[str]]:
    """Return a mask and an iterator of the texts that may contain PII. The rest are never converted to Python."""
    cue_mask = pc.match_substring_regex(texts, CUE_PATTERN).fill_null(False)
    return numbers(cue_mask), (
        text.as_py().decode(errors="replace") for text in texts.filter(cue_mask)
    )


def find_pii(
    docs_df: DataFrame,
    model: SemiMarkovModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for PII, returning ``doc_id`` and ``spans`` (of ``FINDINGS_TYPE``).

    Each input row produces one output row, even if it is a duplicate or has a null ID. Spans use code point offsets
    and are sorted by kind (in ``KINDS`` order), then by start. Null and empty texts have no spans.
    """

    @arrow_udf(FINDINGS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        cue_mask, candidate_texts = _filter_texts_with_cues(texts)
        return pa.array(
            [
                detect_pii_spans(model, next(candidate_texts)) if has_cue else []
                for has_cue in cue_mask
            ],
            _FINDINGS_ARROW_TYPE,
        )

    return docs_df.select(
        col(id_column).alias("doc_id"),
        detect_spans(col(text_column).cast("binary")).alias("spans"),
    )


def redact_pii(
    docs_df: DataFrame, model: SemiMarkovModel, text_column: str = "text"
) -> DataFrame:
    """Replace PII in ``text_column`` with placeholders by kind, keeping all rows and columns. Nulls stay null."""

    @arrow_udf("binary")
    def redact(texts: pa.Array) -> pa.Array:
        cue_mask, candidate_texts = _filter_texts_with_cues(texts)
        return pc.replace_with_mask(
            texts,
            cue_mask,
            pa.array(
                [redact_text(model, text) for text in candidate_texts], texts.type
            ),
        )

    return docs_df.withColumn(
        text_column, redact(col(text_column).cast("binary")).cast("string")
    )
