"""Test that sampling uses stored spans, stays within bounds, and matches samples of the fully replayed layers."""

import pytest

from changefold.jobs import publish
from changefold.plans import models, runs
from changefold.schema import FACT, ORDER_AS_OF
from changefold.sinks.warehouse import Warehouse
from changefold.workflows import marts, report
from changefold.workflows.build import build
from tests import plain
from tests.comparing import to_multiset, column
from tests.feeds import (
    SAMPLE_FEED,
    make_edge_case_landing,
    change,
    make_landing_rows,
    make_landing_df,
    write_inputs,
)

LOGS = {
    "odd_and_repeated": plain.applied(make_edge_case_landing(seed=2)) * 2,
    # No order exists at the first file's cutoff, and the next three cutoffs are neither adjacent nor in sequence.
    "out_of_order": make_landing_rows(
        a=[change(1, "I", None)],
        b=[change(8, "U", 20, "paid")],
        c=[change(2, "I", 10)],
        d=[change(5, "D", 10)],
        e=[change(3, "I", 20), change(4, "U", 10, "paid")],
        f=[change(9, "I", 30)],
    ),
    "only_nulls": make_landing_rows(
        a=[change(None, "I", 10)], b=[change(1, "I", None)]
    ),
    "empty": [],
}


@pytest.mark.parametrize("log", LOGS)
def test_preview_from_stored_spans_matches_log_replay(any_size, tmp_path, log):
    changes_df = make_landing_df(any_size, LOGS[log])
    draft = Warehouse(any_size, tmp_path).draft()
    marts.store_as_of(draft, changes_df)
    from_spans_df = models.preview_order_as_of(
        changes_df, 3, marts.read_as_of_tables(draft)
    )
    replayed_df = models.preview_order_as_of(changes_df, 3)
    assert (from_spans_df.dtypes, to_multiset(from_spans_df)) == (
        replayed_df.dtypes,
        to_multiset(replayed_df),
    )


def test_sampling_does_not_replay_fact_table(spark, tmp_path, monkeypatch):
    original_publish_sections = publish.publish_sections
    files_read = []

    def record_input_files(target, sections):
        files_read.extend(sections[f"sample_{ORDER_AS_OF}"].inputFiles())
        return original_publish_sections(target, sections)

    monkeypatch.setattr(publish, "publish_sections", record_input_files)
    samples_df = publish.sample_every_layer(
        spark,
        write_inputs(
            spark, tmp_path, {"order_changes": make_landing_rows(**SAMPLE_FEED)}
        ),
    )
    assert samples_df.where(f"layer = '{ORDER_AS_OF}'").count() == 8
    assert files_read and not any(f"/{FACT}/" in path for path in files_read)


@pytest.mark.parametrize(
    ("count", "batches"), [(1, "b"), (2, "bcc"), (3, "bccddd"), (4, "bccdddeee")]
)
def test_preview_can_stop_at_first_full_batch(spark, warehouse, count, batches):
    order_id_by_file = {"a": None, "b": 10, "c": 20, "d": 30, "e": 10}
    rows = make_landing_rows(
        **{
            name: [change(seq, "U", order_id)]
            for seq, (name, order_id) in enumerate(order_id_by_file.items())
        }
    )
    changes_df = make_landing_df(spark, rows)
    draft = warehouse.draft()
    marts.store_as_of(draft, changes_df)
    preview_df = models.preview_order_as_of(
        changes_df, count, marts.read_as_of_tables(draft), until_full=True
    )
    assert column(preview_df, "batch") == list(batches)


def test_sampling_ranks_only_rows_within_bounds(spark, tmp_path, monkeypatch):
    original_sample, ranked_counts = runs.sample, []
    monkeypatch.setattr(
        runs,
        "sample",
        lambda df: ranked_counts.append(df.count()) or original_sample(df),
    )
    inserts = [change(index, "I", index, customer_id=index) for index in range(450)]
    files = {"day_1": inserts[:150], "day_2": inserts[150:300], "day_3": inserts[300:]}
    make_landing_df(spark, make_landing_rows(**files)).write.parquet(
        str(tmp_path / "order_changes.parquet")
    )
    assert publish.sample_every_layer(spark, str(tmp_path)).count() == 9 * 120
    assert sorted(ranked_counts) == [120] * 3 + [150] * 3 + [450] * 3


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_landing(seed=4, size=3000) * 2,
        make_landing_rows(a=[change(seq, "I", None) for seq in range(130)]),
        [],
    ],
    ids=["odd_and_repeated", "no_orders", "empty"],
)
def test_bounded_samples_match_full_layer_samples(spark, warehouse, rows):
    landing_df = make_landing_df(spark, rows)
    tables = build(warehouse, landing_df, checked=False).tables
    relations = report.get_relations(tables, landing_df)
    bounded_samples = report.build_sample_sections(
        relations,
        marts.read_as_of_tables(tables),
        report.compute_sample_bounds(relations["change"]),
    )
    for name, full_df in models.with_marts(relations).items():
        assert to_multiset(bounded_samples[f"sample_{name}"]) == to_multiset(
            runs.sample(full_df)
        ), name
