with history as (
    select order_id, max(tx_seq) as highest, bool_or(op = 'D') as flag
    from stored_changes where tx_seq is not null group by order_id
),
compared as (
    select * from stored_orders join history using (order_id)
),
problems (order_id, problem) as (
    select order_id, 'missing_order' from history anti join stored_orders using (order_id)
    union select order_id, 'no_history' from stored_orders anti join history using (order_id)
    union select order_id, 'repeated_order' from stored_orders group by order_id having count(*) > 1
    union select order_id, 'stale' from compared where latest_tx_seq is distinct from highest
    union select order_id, 'wrong_flag' from compared where is_deleted is distinct from flag
    union
    select order_id, 'wrong_values' from compared where latest_tx_seq = highest and not exists (
        from stored_changes as change
        where change.order_id = compared.order_id and change.tx_seq = compared.highest
            and (change.customer_id, change.status, change.amount, change.changed_at)
            is not distinct from (compared.customer_id, compared.status, compared.amount, compared.changed_at)
    )
)
select * from problems where order_id is not null
