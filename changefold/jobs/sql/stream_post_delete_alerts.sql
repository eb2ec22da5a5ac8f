select change.tx_seq, order_id, change.op, change.status, change.amount,
    greatest(change.source_file, min(deletion.source_file)) as detected_in
from traceable as change join traceable as deletion using (order_id)
where change.op is distinct from 'D' and deletion.op = 'D' and deletion.tx_seq < change.tx_seq
group by change.tx_seq, order_id, change.op, change.status, change.amount, change.source_file
