select order_id,
    case
        when count(stored.order_id) = 0 then 'insert'
        when count(incoming.order_id) = 0 then 'keep'
        when count(*) = 1 and bool_and(
            (stored.customer_id, stored.status, stored.amount, stored.changed_at, stored.latest_tx_seq)
            is not distinct from
            (incoming.customer_id, incoming.status, incoming.amount, incoming.changed_at, incoming.latest_tx_seq)
        ) then 'same_values'
        else 'replace'
    end as effect,
    count(stored.order_id) as stored_rows,
    bool_or(stored.is_deleted and incoming.order_id is not null and incoming.is_deleted is not true) is true
        as would_undelete,
    bool_or(stored.latest_tx_seq > incoming.latest_tx_seq) is true as would_go_back
from stored_orders as stored full join traceable_states as incoming using (order_id)
where order_id is not null group by all
