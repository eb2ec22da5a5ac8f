select table_name || '.' || unnest(list_distinct(lacking)) as target, order_id, customer_id, tx_seq
from (
    select 'order_changes' as table_name, order_id, customer_id, tx_seq,
        [if(op is null, 'op', null), if(order_id is null, 'order_id', null), if(tx_seq is null, 'tx_seq', null)]
            as lacking
    from order_changes
    union all
    select 'stored_changes', order_id, customer_id, tx_seq,
        [if(op is null, 'op', null), if(order_id is null, 'order_id', null), if(tx_seq is null, 'tx_seq', null)]
    from stored_changes
    union all
    select 'stored_orders', order_id, customer_id, latest_tx_seq, [
        if(order_id is null, 'order_id', null),
        if(customer_id is null, 'customer_id', null),
        if(is_deleted is null, 'is_deleted', null)
    ]
    from stored_orders
    union all
    select 'stored_customers', null, customer_id, null, ['customer_id'] from stored_customers where customer_id is null
)
