select md5_number_upper(concat(order_id))::decimal(20, 0) as order_key,
    md5_number_upper(concat(customer_id))::decimal(20, 0) as customer_key, *
from (
    select *, true as refreshed from states
    union all
    select * exclude (published_at), false
    from stored_orders anti join states on stored_orders.order_id is not distinct from states.order_id
)
