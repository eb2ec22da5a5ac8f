import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lpad

from changefold.session import ROWS_PER_KEY_RANGE, checkpoint, create_local_df
from changefold.sinks.export import ExportError, export_tables
from changefold.sinks.warehouse import ConcurrentCommitError, Warehouse
from tests.comparing import assert_rows, column


def test_table_writes_become_visible_atomically_on_commit(spark, warehouse):
    warehouse.save("a", spark.range(1))
    snapshot = warehouse.live()
    txn = warehouse.draft()
    txn.replace("a", spark.range(2))
    txn.append("b", spark.range(3))
    txn.marks["note"] = "both"
    assert column(txn.read("a"), "id") == [0, 1]
    assert warehouse.live().names() == ["a"]

    txn.commit()
    live = warehouse.live()
    assert (live.row_count("a"), live.row_count("b"), live.marks) == (
        2,
        3,
        {"note": "both"},
    )
    assert (
        column(snapshot.read("a"), "id")
        == column(warehouse.version(1).read("a"), "id")
        == [0]
    )


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.save("a", spark.range(2))
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.save(
            "a",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) as id"
            ),
        )
    assert column(warehouse.read("a"), "id") == [0, 1]


def test_stale_transaction_raises_concurrent_commit_error(spark, warehouse):
    stale_txn = warehouse.draft()
    warehouse.save("a", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        stale_txn.commit()
    assert warehouse.live().names() == ["a"]


def test_partial_commit_excludes_other_tables_and_metadata(spark, warehouse):
    txn = warehouse.draft()
    txn.append("records", spark.range(1))
    txn.append("results", spark.range(1))
    txn.marks["done"] = True
    txn.commit(only=["records", "never_written"])
    assert (warehouse.live().names(), warehouse.live().marks) == (["records"], {})


def test_table_schema_is_enforced_even_when_empty(spark, warehouse):
    txn = warehouse.draft()
    txn.append("a", spark.sql("select 1 as x, 'one' as y"))
    txn.append("a", spark.sql("select 'two' as y, 2 as x"))
    assert_rows(txn.read("a"), [(1, "one"), (2, "two")])
    txn.truncate("a")
    assert txn.read("a").dtypes == [("x", "int"), ("y", "string")]
    with pytest.raises(ValueError, match="is struct"):
        txn.append("a", spark.range(1))


def test_random_upserts_and_deletes_match_reference_dict(any_size, tmp_path):
    any_size.conf.set(ROWS_PER_KEY_RANGE, "40")
    warehouse = Warehouse(any_size, tmp_path / "a [copy]")
    rng = random.Random(9)
    expected = dict.fromkeys([None, *range(100)], -1)
    warehouse.save("t", create_local_df(any_size, expected.items(), "id int, step int"))

    for step in range(8):
        txn, keys = warehouse.draft(), rng.sample([None, -7, 50, *range(97, 104)], 4)
        changes_df = create_local_df(
            any_size, [(key, step) for key in keys], "id int, step int"
        )
        if step % 3 == 2:
            before_df, after_df = txn.rewrite(
                "t", "id", changes_df, lambda affected_df: affected_df.limit(0)
            )
            assert_rows(
                before_df.exceptAll(after_df),
                [(key, expected.pop(key)) for key in keys if key in expected],
            )
        else:
            txn.upsert("t", changes_df, "id")
            expected |= dict.fromkeys(keys, step)
        txn.commit()
        assert_rows(warehouse.read("t"), list(expected.items()))
        assert warehouse.live().row_count("t") == len(expected)


def test_upsert_rewrites_only_affected_key_ranges(new_session, tmp_path, capsys):
    session = new_session()
    session.conf.set(ROWS_PER_KEY_RANGE, "400")
    txn = Warehouse(session, tmp_path).draft()
    txn.append("t", session.range(1000))
    txn.rewrite("t", "id", session.range(1), lambda affected_df: affected_df)
    first, middle, last = txn.folders("t")

    txn.upsert("t", session.range(500, 510), "id")
    assert set(txn.folders("t")) & {first, middle, last} == {first, last}
    assert column(txn.read("t"), "id") == list(range(1000))
    txn.read("t").explain()
    assert "Join" not in capsys.readouterr().out


def test_consolidate_compacts_appended_folders(spark, warehouse):
    txn = warehouse.draft()
    for start in range(3):
        txn.append("t", spark.range(start, start + 1))
    txn.consolidate("t")
    assert (len(txn.folders("t")), column(txn.read("t"), "id")) == (1, [0, 1, 2])


def test_unused_folders_come_from_expired_versions_and_uncommitted_transactions(
    spark, warehouse
):
    warehouse.save("t", spark.range(1))
    uncommitted_txn = warehouse.draft()
    uncommitted_txn.replace("u", spark.range(1))
    warehouse.save("t", spark.range(2))
    assert warehouse.unused_folders(keep_versions=2) == uncommitted_txn.folders("u")
    assert warehouse.unused_folders(keep_versions=1) == warehouse.version(1).folders(
        "t"
    ) + uncommitted_txn.folders("u")


def test_partitions_can_be_read_individually(spark, warehouse):
    warehouse.save(
        "t",
        spark.range(6).withColumn("batch", lpad(col("id") % 2, 2, "0")),
        partition_by=["batch"],
    )
    [folder] = warehouse.live().folders("t")
    assert column(spark.read.parquet(f"{folder}/batch=01"), "id") == [1, 3, 5]
    assert column(warehouse.read("t").where("batch = '00'"), "id") == [0, 2, 4]


def test_temporary_storage_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in Warehouse(spark).root
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_export_preserves_nulls_decimals_timestamps_and_unicode(spark, warehouse):
    max_changed_at = datetime(2025, 3, 1, 2, 3, 4, 5)
    rows = [
        ('"\U0001f600"\n ', Decimal("-99999999.99"), max_changed_at),
        ("", Decimal("0.10"), datetime.min),
        (None,) * 3,
    ]
    orders_df = create_local_df(
        spark,
        rows + rows,
        "status string, amount decimal(10,2), changed_at timestamp_ntz",
    )
    summary_df = export_tables(
        {"orders": orders_df, "nothing": spark.range(0)}, warehouse
    )
    assert_rows(
        summary_df,
        [
            ("orders", 6, Decimal("-199999999.78"), max_changed_at),
            ("nothing", 0, None, None),
        ],
    )
    assert_rows(
        spark.read.json(warehouse.live().folders("orders"), orders_df.schema),
        rows + rows,
    )


def test_export_replaces_previous_export_only_if_round_trip_succeeds(spark, warehouse):
    export_tables({"old": spark.range(1)}, warehouse)
    export_tables({"new": spark.range(2)}, warehouse)
    assert warehouse.live().names() == ["new", "summary"]
    # Use a synthetic string with invalid UTF-8, which JSON cannot represent.
    with pytest.raises(ExportError):
        export_tables(
            {"new": spark.range(2).selectExpr("cast(x'ff' as string) as status")},
            warehouse,
        )
    assert column(warehouse.read("new"), "id") == [0, 1]


def test_export_rejects_target_containing_other_tables(spark, warehouse):
    warehouse.save("load_ledger", spark.range(1))
    with pytest.raises(ExportError, match="a folder of its own"):
        export_tables({"orders": spark.range(1)}, warehouse)
    assert warehouse.live().names() == ["load_ledger"]


def test_sequence_numbers_compress_to_under_one_bit_per_row(spark, warehouse, tmp_path):
    written_df = warehouse.save("log", spark.range(7_000_000_000, 7_001_000_000, 10))
    assert written_df.agg(count("*"), F.max("id")).first() == (100_000, 7_000_999_990)
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 100_000 / 8
    )
