select count(*) as orders_total,
    count(*) filter (not is_deleted) as orders_open,
    count(*) filter (is_deleted) as orders_deleted,
    (select count(*) from applied) as changes_applied,
    (
        select count(*) from order_changes join applied using (tx_seq)
        where applied.source_file < order_changes.source_file
    ) as redelivered_ignored
from states
