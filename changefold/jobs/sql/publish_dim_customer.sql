select md5_number_upper(concat(customer_id))::decimal(20, 0) as customer_key, *
from (
    select distinct customer_id, true as refreshed from applied
    union all
    select customer_id, false
    from stored_customers anti join applied on stored_customers.customer_id is not distinct from applied.customer_id
)
