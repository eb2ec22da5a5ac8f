with cells as (
    select tx_seq, order_id, op, unnest(['customer_id', 'status', 'amount']) as column_name,
        unnest([customer_id::varchar, status, amount::varchar]) as new_value
    from traceable
)
select tx_seq, order_id, column_name, lag(new_value) over history as old_value, new_value
from cells window history as (partition by order_id, column_name order by tx_seq)
qualify op = 'U' and row_number() over history > 1 and old_value is distinct from new_value
