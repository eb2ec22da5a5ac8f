"""Tests for MinHash near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.minhash import drop_near_duplicates, cluster_near_duplicates
from changefold.llm.signatures import SignatureIndex
from changefold.session import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpora import connected_components, make_documents_df, make_random_text


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_rows():
    """Build a large cluster, a transitive chain, and near-threshold variants of a text that is itself absent."""
    rows = [
        (n, apply_random_edits(make_random_text("hot", 200), n, n % 3))
        for n in range(60)
    ]
    rows += [
        (100 + n, apply_random_edits(make_random_text("crowd", 60), n, 1 + n % 4))
        for n in range(80)
    ]
    rows += [
        (
            200 + n,
            apply_random_edits(make_random_text("twins", 100), n // 2, 6)
            + " end" * (n % 2),
        )
        for n in range(40)
    ]
    chain_text = make_random_text("chain", 100)
    for n in range(15):
        chain_text = apply_random_edits(chain_text, -n, 4)
        rows.append((320 - n, chain_text))
    edge_cases = [
        None,
        "",
        " \t",
        "one",
        "ONE\n",
        "one one",
        "one one one",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
    ]
    return (
        rows
        + list(enumerate(edge_cases, start=400))
        + [(-1, make_random_text(1, 50_000)), (2**62, make_random_text(1, 45_000))]
    )


def reference_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0 < 4 * len(shingles[a] | shingles[b]) <= 5 * len(shingles[a] & shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in connected_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(("size", "tile_bytes"), [(2, 20_000), (5, 1 << 21)])
def test_clusters_match_brute_force(spark, size, tile_bytes):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows, clashing=("class", "key", "digest", "kept"))
    assert_rows(
        cluster_near_duplicates(docs, size, tile_bytes=tile_bytes).drop("n_rows"),
        reference_clusters(rows, size),
    )


def test_keeps_one_row_per_cluster(spark):
    text = make_random_text("copy", 50)
    rows = [
        (3, text),
        (2, text),
        (2, text),
        (None, text),
        (4, None),
        (5, None),
        (6, "first"),
        (6, "second"),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows, clashing=["kept"])
    )
    assert deduplicated.columns == ["doc_id", "text", "kept"]
    assert_rows(
        deduplicated.drop("kept"),
        [(2, text), (None, text), (4, None), (5, None), (6, "second")],
    )


def test_duplicate_ids_keep_the_row_used_for_comparison(spark):
    rows = [
        (1, None, "a"),
        (1, "abc", "z"),
        (1, "abc", "b"),
        (1, "abc", "y"),
        (2, "abc", "a"),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    assert_rows(drop_near_duplicates(docs), [(1, "abc", "b")])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.integers(1, 6),
    st.integers(3, 6),
    st.integers(0, 2),
    st.randoms(use_true_random=False),
)
def test_signatures_within_radius_always_share_a_key(
    chunks, chunk_symbols, chunk_errors, rng
):
    index = SignatureIndex(chunks, chunk_symbols, chunk_errors)
    signatures = np.zeros((3, index.length), np.uint8)
    signatures[1, rng.sample(range(index.length), index.radius)] = 1
    signatures[2].reshape(chunks, -1)[:, : chunk_errors + 1] = 1
    original_keys, near_keys, far_keys = index.keys(signatures)
    assert set(original_keys) & set(near_keys)
    assert not set(original_keys) & set(far_keys)


def test_signature_distance_estimates_jaccard_distance():
    index = SignatureIndex.for_threshold(0.8)
    n_pairs = 400
    hashes = (
        np.random.default_rng(0).integers(0, 2**63, (n_pairs, 100)).astype(np.uint64)
    )
    offsets = np.arange(n_pairs + 1) * 90
    distances = (
        index.sign(hashes[:, :90].ravel(), offsets)
        != index.sign(hashes[:, 10:].ravel(), offsets)
    ).sum(axis=1)
    assert index == SignatureIndex()
    assert distances.mean() == pytest.approx(0.2 * index.length, abs=1)
    assert distances.std() < 6 and distances.max() <= index.radius
