with candidates as (
    select * exclude (published_at), false as in_history from stored_orders
    union all
    select order_id, customer_id, status, amount, changed_at, tx_seq, op = 'D', changed_at, true
    from stored_changes where tx_seq is not null
),
mended as (
    select order_id,
        unnest(first({customer_id: customer_id, status: status, amount: amount, changed_at: changed_at}
            order by latest_tx_seq desc, in_history desc, customer_id desc, status desc, amount desc, changed_at desc)),
        max(latest_tx_seq) as latest_tx_seq,
        bool_or(is_deleted) as is_deleted,
        min(deleted_at) filter (is_deleted) as deleted_at
    from candidates where order_id is not null group by order_id
),
counted as (
    select *, (select count(*) from stored_orders where order_id = mended.order_id) as stored_rows from mended
)
select * exclude (stored_rows),
    case stored_rows when 0 then 'restored' when 1 then 'corrected' else 'collapsed' end as repair
from counted
where stored_rows > 1
    or order_id in (select order_id from (from mended except select * exclude (published_at) from stored_orders))
