"""Tests for passage and substring deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.arrays import mix64
from changefold.llm.batches import Texts, Words
from changefold.llm.suffix_sort import HASH_BASES, remove_seen_strings, sort_suffixes
from changefold.llm.suffix_trees import (
    find_hot_prefixes,
    build_subtrees,
    remove_repeated_passages,
)
from changefold.llm.windows import NgramHashes, split_into_anchored_runs
from changefold.session import create_local_df, session_settings
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, make_random_text

CONFLICTING_COLUMNS = ("spans", "start", "n_words", "bucket", "kept")


def make_edge_case_rows():
    randrange = random.Random(1).randrange
    passage = make_random_text("passage", 60)
    rows = [
        (
            n,
            f"{make_random_text(n, randrange(50))}\n{passage}\t {make_random_text(-n, randrange(50))}",
        )
        for n in range(1, 40)
    ]
    rows += [(100 + n, make_random_text(n, 200, vocabulary=2)) for n in range(10)]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, "la " * 400),
        (204, "la " * 40),
        (205, "é\x00ß " * 90),
    ]
    rows += [
        (206, "x" + "é\x00ß " * 30),
        (-5, passage[:150]),
        (2**62, make_random_text("long", 60_000) + " " + passage),
    ]
    return [
        *rows,
        (300, make_random_text("twice", 50)),
        (300, make_random_text("twice", 50)),
        (None, passage),
    ]


def reference_passage_dedup(rows, window):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    starts = [
        range(len(words) - window + 1) if doc_id is not None else ()
        for doc_id, words in texts
    ]
    counts = Counter(
        tuple(words[i : i + window])
        for (_, words), doc_starts in zip(texts, starts)
        for i in doc_starts
    )
    for (doc_id, words), doc_starts in zip(texts, starts):
        removed = {
            i + offset
            for i in doc_starts
            if counts[tuple(words[i : i + window])] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), b" ".join(
            w for i, w in enumerate(words) if i not in removed
        ).decode()


def reference_substring_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    starts = [
        range(len(data) - window + 1) if doc_id is not None else ()
        for doc_id, data in texts
    ]
    min_doc_ids = {}
    for (doc_id, data), doc_starts in zip(texts, starts):
        for i in doc_starts:
            min_doc_ids[data[i : i + window]] = min(
                doc_id, min_doc_ids.get(data[i : i + window], doc_id)
            )
    for (doc_id, data), doc_starts in zip(texts, starts):
        removed = {
            i + offset
            for i in doc_starts
            if min_doc_ids[data[i : i + window]] < doc_id
            for offset in range(window)
        }
        deduplicated = bytes(byte for i, byte in enumerate(data) if i not in removed)
        yield doc_id, len(data), len(removed), sum(
            i - 1 not in removed for i in removed
        ), deduplicated


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(35, 250_000), (35, 64), (9, 16), (1, 1000)]
)
def test_passage_dedup_matches_brute_force(spark, window, group_suffixes):
    rows = make_edge_case_rows()
    deduplicated = remove_repeated_passages(
        make_documents_df(spark, rows, CONFLICTING_COLUMNS),
        window,
        group_suffixes=group_suffixes,
    )
    assert_rows(
        deduplicated.select("doc_id", "n_words", "n_removed", "text"),
        reference_passage_dedup(rows, window),
    )


@pytest.mark.parametrize(
    ("window", "batch_rows"), [(50, 10_000), (50, 7), (20, 100), (2, 10_000)]
)
def test_substring_dedup_matches_brute_force(spark, window, batch_rows):
    rows = make_edge_case_rows()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        deduplicated = remove_seen_strings(
            make_documents_df(spark, rows, CONFLICTING_COLUMNS), window
        )
    assert_rows(
        deduplicated.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
        ),
        reference_substring_dedup(rows, window),
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_seen_strings])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


def test_different_texts_with_same_id_share_spans(spark):
    docs = make_documents_df(spark, [(1, "a b c d"), (2, "a b c d"), (2, "x y")])
    assert_rows(
        remove_repeated_passages(docs, 3).select("doc_id", "n_removed"),
        [(1, 4), (2, 4), (2, 2)],
    )
    assert_rows(
        remove_seen_strings(docs, 5).select("doc_id", "n_removed"),
        [(1, 0), (2, 7), (2, 3)],
    )


def test_only_hot_prefixes_are_extended(spark):
    texts = (
        [f"the a{n} b c d" for n in range(9)]
        + [f"one two three four e{n}" for n in range(9)]
        + ["x y z w v"]
    )
    rows = [(n, 0, text.encode()) for n, text in enumerate(texts)]
    hot_prefixes = find_hot_prefixes(
        create_local_df(spark, rows, "doc_id long, start long, text binary"),
        window=5,
        limit=4,
    )
    assert [len(level) for level in hot_prefixes] == [2, 1, 0]


def test_subtree_keeps_only_nodes_with_multiple_leaves():
    top, bottom = build_subtrees(
        np.array([[1, 5], [2, 5], [1, 6], [1, 5], [3, 5], [3, 7]], np.uint64)
    )
    assert (top.leaves.tolist(), top.nodes.tolist()) == (
        [0, 2, 3, 4, 5],
        [0, 0, 0, 1, 1],
    )
    assert (bottom.leaves.tolist(), bottom.nodes.tolist()) == ([0, 3], [0, 0])


@settings(deadline=None)
@given(st.text("ab\x00é", min_size=8, max_size=80), st.integers(1, 8), st.booleans())
def test_suffixes_sort_lexicographically_despite_hash_collisions(
    text, depth, force_collisions
):
    data = text.encode()
    suffixes = np.arange(len(data) - depth + 1)
    bases = (1, *HASH_BASES) if force_collisions else HASH_BASES
    order, is_duplicate = sort_suffixes(
        Texts.of(pa.array([data])), suffixes, np.array([len(suffixes)]), depth, bases
    )
    windows = [data[i : i + depth] for i in order]
    assert order.tolist() == sorted(suffixes, key=lambda i: data[i : i + depth])
    assert is_duplicate[1:].tolist() == [
        previous == current for previous, current in zip(windows, windows[1:])
    ]


def test_hash_collision_is_detected():
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            Texts.of(pa.array([b"baxabx"])),
            np.array([0, 3]),
            np.array([2]),
            3,
            bases=[1],
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_each_window_is_in_one_run_and_equal_windows_share_an_anchor(texts, window):
    symbols = mix64(np.array([symbol for text in texts for symbol in text], np.uint64))
    runs = split_into_anchored_runs(
        NgramHashes(symbols, np.cumsum([0, *map(len, texts)]), 1), window
    )
    positions, anchors = [], {}
    for row, start, count, anchor_offset, anchor in zip(*runs):
        for shift in range(count):
            positions.append((row, start + shift))
            content = tuple(texts[row][start + shift : start + shift + window])
            assert anchors.setdefault(content, (anchor, anchor_offset - shift)) == (
                anchor,
                anchor_offset - shift,
            )
    assert positions == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00 \t\n\x0b\x0c\r\x1c ", max_size=60), min_size=1, max_size=5)
)
def test_splits_on_ascii_whitespace_and_hashes_whole_words(texts):
    words = Words.of(pa.array(texts))
    expected = [word for text in texts for word in text.encode().split()]
    assert words.spelled(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )
