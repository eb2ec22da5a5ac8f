"""Tests for routing packed records to buckets, using as many shuffle rounds as the bucket count requires."""

import numpy as np
import pytest

from changefold.llm import parcels
from changefold.llm.arrays import mix64
from changefold.llm.batches import numbers
from changefold.llm.minhash import cluster_near_duplicates
from changefold.llm.suffix_sort import remove_seen_strings
from changefold.llm.suffix_trees import remove_repeated_passages
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df
from tests.llm.test_minhash import reference_clusters
from tests.llm.test_repeats import (
    make_edge_case_rows,
    reference_passage_dedup,
    reference_substring_dedup,
)


@pytest.fixture
def several_hops(monkeypatch):
    """Lower the fan-out so that a few buckets need multi-hop routing, as a very large corpus would."""
    monkeypatch.setattr(parcels, "FAN_OUT", 3)


@pytest.mark.parametrize(
    "buckets", [1, 255, 4096, 4097, 65_536, 4096**2, 4096**2 + 1, 10**9]
)
def test_payloads_per_batch_are_bounded_by_fan_out(buckets):
    records = np.arange(50_000)
    assert len(parcels.parcels(records, records, buckets)) <= parcels.FAN_OUT
    assert len(parcels.parcels(records[:0], records[:0], buckets)) == 0


@pytest.mark.parametrize("buckets", [3, 4, 27, 50])
def test_each_record_is_routed_to_its_bucket_exactly_once(spark, several_hops, buckets):
    pack_records = parcels.parcels

    def pack_batches(batches):
        return (
            pack_records(numbers(batch["id"]), numbers(batch["id"]) % 400, buckets)
            for batch in batches
        )

    payloads = spark.range(1000, numPartitions=5).mapInArrow(
        pack_batches, parcels.PAYLOAD_SCHEMA
    )
    routed_rows = parcels.route_to_buckets(payloads, np.dtype("i8"), buckets).collect()
    assignments = sorted(
        (record, row.bucket)
        for row in routed_rows
        for record in parcels.unpack(row.parcel, np.int64)
    )
    assert assignments == list(enumerate(mix64(np.arange(1000) % 400) % buckets))


def test_multi_hop_routing_preserves_operator_results(spark, several_hops):
    rows = make_edge_case_rows()[:-2]
    docs = make_documents_df(spark, rows)
    assert_rows(
        remove_repeated_passages(docs).drop("spans"), reference_passage_dedup(rows, 35)
    )
    deduplicated = remove_seen_strings(docs).selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    assert_rows(deduplicated, reference_substring_dedup(rows, 50))
    assert_rows(
        cluster_near_duplicates(docs, 2).drop("n_rows"), reference_clusters(rows, 2)
    )
