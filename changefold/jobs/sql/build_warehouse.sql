select 'dim_order' as table_name, count(*) as row_count, sum(amount)::decimal(20, 2) as amount_sum,
    count(*) filter (is_deleted) as deleted_rows
from states
union all select 'dim_customer', count(*), null, 0 from (select distinct customer_id from applied)
union all select 'fact_order_change', count(*), sum(amount)::decimal(20, 2), 0 from applied
union all select 'dm_open_orders', count(*), sum(amount)::decimal(20, 2), 0 from states where not is_deleted
union all select 'dm_order_as_of', count(*), sum(amount)::decimal(20, 2), count(*) filter (is_deleted) from as_of
