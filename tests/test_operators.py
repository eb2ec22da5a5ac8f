"""Compare the generic operators with brute-force results, using both their small- and large-input plans."""

import random
import statistics
from itertools import pairwise

import pytest

from changefold.operators.as_of import count_states_as_of, state_as_of
from changefold.operators.bitsets import get_first_batch_per_seq, find_missing_ranges
from changefold.operators.bloom import BloomFilter
from changefold.operators.components import connected_components
from changefold.operators.lookup import BatchKeyFilter, merge_ranges
from changefold.operators.ranking import exact_median, rank_descending
from changefold.session import create_local_df
from tests import plain
from tests.comparing import assert_rows, to_multiset
from tests.feeds import make_edge_case_landing, make_landing_df


def test_state_as_of_replays_log_up_to_each_batch_cutoff(any_size):
    changes = plain.applied(make_edge_case_landing(seed=2))
    sequenced_changes = [change for change in changes if change.tx_seq is not None]
    expected = []
    for batch in {change.source_file for change in sequenced_changes}:
        cutoff = max(
            change.tx_seq for change in sequenced_changes if change.source_file == batch
        )
        states = plain.compute_order_states(
            [
                change
                for change in sequenced_changes
                if change.tx_seq <= cutoff and change.order_id is not None
            ]
        )
        expected += [
            (batch, order_id, status, is_deleted)
            for order_id, _, status, *_, is_deleted, _ in states
        ]

    changes_df = make_landing_df(any_size, changes)
    assert_rows(
        state_as_of(changes_df, ["order_id"], "tx_seq", "source_file", ["status"]),
        expected,
    )
    assert count_states_as_of(changes_df, ["order_id"], "tx_seq", "source_file") == len(
        expected
    )


@pytest.fixture
def sightings():
    """Return (batch, seq) rows around bitset word boundaries, zero and the bigint limits, often repeated across batches."""
    rng = random.Random(4)
    seqs = [seq for seq in range(-200, 200) if rng.random() < 0.85]
    seqs += [*range(256, 448), 2**62, 2**63 - 1, -(2**63), None]
    return [(rng.choice("abc"), seq) for seq in seqs for _ in range(rng.randint(1, 3))]


def test_get_first_batch_per_seq_returns_minimum_batch(spark, sightings):
    first_batch = {
        seq: batch
        for batch, seq in sorted(sightings, key=lambda row: row[0], reverse=True)
    }
    result_df = get_first_batch_per_seq(
        create_local_df(spark, sightings, "batch string, seq bigint"), "seq", "batch"
    )
    assert_rows(result_df.select("seq", "batch"), list(first_batch.items()))


def test_find_missing_ranges_returns_sequence_gap_bounds(any_size, sightings):
    first_batch = {
        seq: batch
        for batch, seq in sorted(
            (row for row in sightings if row[1] is not None), reverse=True
        )
    }
    expected = [
        (low, first_batch[low], high, first_batch[high])
        for low, high in pairwise(sorted(first_batch))
        if high - low > 1
    ]
    gaps_df = find_missing_ranges(
        create_local_df(any_size, sightings, "batch string, seq bigint"), "seq", "batch"
    )
    assert_rows(
        gaps_df.selectExpr("before.seq as low", "before.batch as low_batch", "after.*"),
        expected,
    )


def test_batch_key_filter_is_null_safe_and_does_not_duplicate_rows(any_size):
    stored_df = create_local_df(
        any_size,
        [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (9, "e"), (None, "f")],
        "id int, v string",
    )
    key_filter = BatchKeyFilter(
        create_local_df(any_size, [(1,), (3,), (3,), (None,)], "id int"), "id"
    )
    expected = [(1, "a"), (3, "c"), (3, "d"), (None, "f")]
    assert_rows(key_filter.rows_of(stored_df), expected)
    assert (
        set(expected)
        <= set(to_multiset(key_filter.rows_near(stored_df)))
        <= {*expected, (2, "b")}
    )


def test_merge_ranges_preserves_widest_gaps():
    ranges = [(1, 2), (4, 5), (90, 95), (97, 97), (500, 501)]
    assert merge_ranges(ranges, 3) == [(1, 5), (90, 97), (500, 501)]
    assert merge_ranges(ranges, 1) == [(1, 501)]
    assert merge_ranges(ranges, 9) == ranges


def test_outlier_key_does_not_widen_scan_range(new_session, tmp_path, capsys):
    session = new_session(as_if_large=True)
    session.range(0, 2**32, 2**22).write.parquet(str(tmp_path / "log"))
    batch_df = create_local_df(
        session, [(0,), (2**31,), (2**31 + 5,), (-(2**63),)], "id bigint"
    )
    candidates_df = BatchKeyFilter(batch_df, "id").rows_near(
        session.read.parquet(str(tmp_path / "log"))
    )
    assert_rows(candidates_df, [(0,), (2**31,)])
    candidates_df.explain("formatted")
    assert (
        f"And(GreaterThanOrEqual(id,{2**31}),LessThanOrEqual(id,{2**31 + 5}))"
        in capsys.readouterr().out
    )


def test_tied_scores_share_rank(any_size):
    scores = [0] * 60 + [random.Random(seed).randint(-5, 5) for seed in range(60)]
    ranked_df = rank_descending(
        create_local_df(any_size, enumerate(scores), "id int, score int"),
        "score",
        "id",
        "rank",
    )
    assert_rows(
        ranked_df,
        [
            (n, score, 1 + sum(other > score for other in scores))
            for n, score in enumerate(scores)
        ],
    )


def test_medians_are_exact(any_size):
    groups = {
        "one": [4],
        "even": [1, 2, 8, 9],
        "tied": [1, 5, 5, 5, 9, 9],
        "hot": [n * n % 97 for n in range(200)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    medians_df = exact_median(
        create_local_df(any_size, rows, "key string, value int"),
        ["key"],
        "value",
        "median",
    )
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(6).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 480)),
        (1, 2),
        (2, 1),
        (7, 7),
        (8, None),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [(node, 1000) for node in range(1001, 1200)] + [
        (node, 400) for node in [*range(401, 480), 500]
    ]
    assert_rows(components_df, [*expected, (2, 1)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(any_size):
    ids_df = any_size.range(2**40, 2**40 + 60_000)
    bloom = BloomFilter.build(ids_df.where("id % 3 = 0"), "id")
    probed_df = bloom.screen(ids_df, "id", "maybe")
    assert probed_df.where("id % 3 = 0 and not maybe").count() == 0
    assert probed_df.where("id % 3 > 0 and maybe").count() < 40_000 / 1_000
