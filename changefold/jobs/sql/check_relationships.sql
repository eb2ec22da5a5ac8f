select target, missing_value, count(*) as failing_rows
from (
    select 'stored_orders.customer_id' as target, customer_id as missing_value
    from stored_orders anti join stored_customers using (customer_id)
    union all
    select 'stored_changes.order_id', order_id from stored_changes anti join stored_orders using (order_id)
)
where missing_value is not null group by all
