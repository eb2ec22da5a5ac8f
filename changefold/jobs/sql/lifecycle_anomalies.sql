with firsts as (
    select order_id, min(tx_seq) as first_change,
        min(tx_seq) filter (op = 'I') as first_insert, min(tx_seq) filter (op = 'D') as first_delete,
        exists (from stored_orders where stored_orders.order_id = traceable.order_id) as is_stored
    from traceable group by order_id
)
select tx_seq,
    unnest(list_distinct([
        if(tx_seq = first_change and op is distinct from 'I' and not is_stored, 'no_insert', null),
        if(tx_seq > first_insert and op = 'I', 'repeat_insert', null),
        if(tx_seq > first_delete, if(op = 'D', 'repeat_delete', 'change_after_delete'), null)
    ])) as anomaly,
    order_id, op, source_file
from traceable join firsts using (order_id)
