"""Pure-Python reference implementation of the change feed rules, favoring clarity over speed."""

import csv
import io
from itertools import groupby

from changefold.schema import CHANGE_FIELDS


def nulls_first_key(value):
    """Return a sort key that orders None before all other values."""
    return (value is not None, value or 0)


def applied(raw_changes):
    """Deduplicate changes by sequence number, keeping the earliest by source file and row number."""
    first_by_seq = {}
    for change in sorted(
        raw_changes, key=lambda change: (change.source_file, change.row_num)
    ):
        first_by_seq.setdefault(change.tx_seq, change)
    return list(first_by_seq.values())


def compute_order_states(changes):
    """Compute the current state of each order. The changes must already be deduplicated."""
    sorted_changes = sorted(
        changes,
        key=lambda change: (
            nulls_first_key(change.order_id),
            nulls_first_key(change.tx_seq),
        ),
    )
    result = []
    for order_id, group in groupby(sorted_changes, lambda change: change.order_id):
        history = list(group)
        latest = history[-1]
        ops = {change.op for change in history} - {None}
        delete_times = [
            change.changed_at
            for change in history
            if change.op == "D" and change.changed_at
        ]
        values = (
            latest.customer_id,
            latest.status,
            latest.amount,
            latest.changed_at,
            latest.tx_seq,
        )
        result.append(
            (
                order_id,
                *values,
                "D" in ops if ops else None,
                min(delete_times, default=None),
            )
        )
    return result


def redelivered(raw_changes):
    """Count rows whose non-null sequence number already appeared in an earlier file."""
    first_file_by_seq = {
        change.tx_seq: change.source_file for change in applied(raw_changes)
    }
    return sum(
        change.tx_seq is not None
        and first_file_by_seq[change.tx_seq] < change.source_file
        for change in raw_changes
    )


def records(source_file, text):
    """Parse a CSV change file into records of raw strings, prefixed with the source file and row number."""
    header, *rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    result = []
    for row_num, row in enumerate(filter(None, rows), start=1):
        values_by_column = dict(zip(header, row + [""] * len(header), strict=False))
        result.append(
            (
                source_file,
                row_num,
                *(values_by_column.get(name) or None for name in CHANGE_FIELDS),
            )
        )
    return result
