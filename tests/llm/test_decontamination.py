"""Test benchmark contamination detection against a brute-force reference."""

import random

import pytest

from changefold.llm.decontamination import drop_contaminated, find_benchmark_items
from changefold.session import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, make_random_text


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def shingles(text, width):
    words = (text or "").lower().replace(",", " ").split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def item_shingles(text):
    return next(
        filter(None, (shingles(text, width) for width in (5, 4, 3, 2, 1))), set()
    )


@pytest.mark.parametrize(("as_if_large", "threshold"), [(False, 0.8), (True, 0.5)])
def test_pairs_match_brute_force(new_session, as_if_large, threshold):
    session = new_session(as_if_large)
    rng = random.Random(2)
    items = [
        (size, make_random_text(f"item{size}", size))
        for size in (4, 5, 6, 9, 14, 20, 21, 36, 37, 150)
    ]
    rows = [
        (-1, None),
        (-2, ""),
        (
            -3,
            make_random_text("long", 60_000)
            + " "
            + items[4][1].upper().replace(" ", ",\n"),
        ),
    ]
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        words.insert(
            rng.randrange(len(words) + 1),
            make_random_text(doc_id, rng.choice([0, 0, 300])),
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_random_text(-doc_id, 30),
                        *words[rng.randrange(len(words) // 3 + 1) :],
                    ]
                ),
            )
        )
    items += [(None, items[5][1]), (500, None), (501, "")]
    overlaps = [
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles(item)) / max(len(item_shingles(item)), 1),
        )
        for doc_id, doc_shingles in (
            (doc_id, shingles(text, 5) | shingles(text, 4)) for doc_id, text in rows
        )
        for item_id, item in items
    ]
    expected = [
        (doc_id, item_id, float(f"{overlap:.10g}"))
        for doc_id, item_id, overlap in overlaps
        if overlap >= threshold
    ]
    docs = make_documents_df(
        session, rows + rows[:50], clashing=("words", "hash", "item_id")
    )
    assert len(expected) > 50
    assert_rows(
        find_benchmark_items(
            docs, make_benchmark_df(session, items + items[:6]), threshold=threshold
        ),
        expected,
    )


def test_finds_items_regardless_of_shared_instruction_ratio(spark):
    instruction = make_random_text("instruction", 30)
    items = [
        (n, f"{instruction} {make_random_text(n, 1 if n < 10 else 40)}")
        for n in range(20)
    ]
    docs = make_documents_df(spark, [(1, instruction), (2, items[15][1])])
    matches_df = find_benchmark_items(docs, make_benchmark_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert_rows(
        matches_df, [*((doc_id, n) for doc_id in (1, 2) for n in range(10)), (2, 15)]
    )


def test_items_shorter_than_shingle_require_full_match(spark):
    items = [
        (1, "Alpha"),
        (2, "beta gamma"),
        (3, "one two three"),
        (4, "one two three four"),
        (5, "?!"),
    ]
    rows = [
        (1, "alpha"),
        (2, "gamma beta alphabet"),
        (3, "One, two, three."),
        (4, "one two three four beta gamma"),
    ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(
        matches_df, [(1, 1, 1.0), (3, 3, 1.0), (4, 2, 1.0), (4, 3, 1.0), (4, 4, 1.0)]
    )


def test_drops_only_contaminated_documents(spark):
    item = make_random_text("item", 20)
    clean_rows = [(1, make_random_text(1, 40)), (2, None), (2, None), (None, item)]
    docs = make_documents_df(spark, [*clean_rows, (3, f"before {item} after")])
    assert_rows(
        drop_contaminated(docs, make_benchmark_df(spark, [(7, item)])), clean_rows
    )


def test_empty_input_returns_no_pairs(spark):
    assert (
        find_benchmark_items(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, make_random_text(1, 9))]),
        ).collect()
        == []
    )
    assert (
        find_benchmark_items(
            make_documents_df(spark, [(1, make_random_text(1, 9))]),
            make_benchmark_df(spark, []),
        ).collect()
        == []
    )
