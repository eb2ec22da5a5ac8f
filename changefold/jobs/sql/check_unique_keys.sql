select target, key_value, count(*) as occurrences
from (
    select 'stored_orders.order_id' as target, order_id as key_value from stored_orders
    union all select 'stored_customers.customer_id', customer_id from stored_customers
    union all select 'stored_changes.tx_seq', tx_seq from stored_changes
)
where key_value is not null group by all having occurrences > 1
