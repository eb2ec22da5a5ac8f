select dropped.source_file, dropped.row_num, tx_seq,
    applied.source_file as applied_file, applied.row_num as applied_row_num,
    concat_ws(',',
        if(dropped.op is distinct from applied.op, 'op', null),
        if(dropped.order_id is distinct from applied.order_id, 'order_id', null),
        if(dropped.customer_id is distinct from applied.customer_id, 'customer_id', null),
        if(dropped.status is distinct from applied.status, 'status', null),
        if(dropped.amount is distinct from applied.amount, 'amount', null),
        if(dropped.changed_at is distinct from applied.changed_at, 'changed_at', null)
    ) as differing_columns,
    (dropped.op = 'D') is true and applied.op is distinct from 'D' as lost_delete
from order_changes as dropped join applied using (tx_seq) where differing_columns <> ''
