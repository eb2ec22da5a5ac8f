with marked as (
    select *, concat_ws(',',
        if(op is null, 'null_op', null),
        if(op not in ('I', 'U', 'D'), 'bad_op', null),
        if(order_id is null, 'null_order_id', null),
        if(customer_id is null, 'null_customer_id', null),
        if(status not in ('pending', 'paid', 'shipped', 'cancelled'), 'bad_status', null),
        if(tx_seq is null, 'null_tx_seq', null)
    ) as reasons
    from order_changes
)
select *, exists (from marked as other where other.tx_seq = marked.tx_seq and other.reasons = '') as has_valid_copy
from marked where reasons <> ''
