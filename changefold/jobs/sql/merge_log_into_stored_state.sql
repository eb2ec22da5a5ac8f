with candidates as (
    select * exclude (published_at), true as is_stored from stored_orders where order_id is not null
    union all
    select order_id, customer_id, status, amount, changed_at, tx_seq, op = 'D', changed_at, false from traceable
)
select order_id,
    unnest(first({customer_id: customer_id, status: status, amount: amount, changed_at: changed_at}
        order by latest_tx_seq desc, is_stored desc, customer_id desc, status desc, amount desc, changed_at desc)),
    max(latest_tx_seq) as latest_tx_seq,
    bool_or(is_deleted is true) as is_deleted,
    min(deleted_at) filter (is_deleted) as deleted_at
from candidates group by order_id
