select md5_number_upper(concat(order_id))::decimal(20, 0) as order_key,
    md5_number_upper(concat(customer_id))::decimal(20, 0) as customer_key, *,
    (select count(*) from applied where applied.order_id is not distinct from states.order_id) as fact_rows
from states
