with stored_cuts as (
    select source_file as batch, max(tx_seq) as cut from stored_changes group by source_file
),
stored_as_of as (
    select first(amount order by tx_seq desc, amount desc nulls last) as amount
    from stored_cuts join stored_changes on tx_seq <= cut where order_id is not null group by batch, order_id
)
select 'dim_order' as table_name, count(*) as row_count, sum(amount)::decimal(20, 2) as amount_sum,
    max(changed_at) as last_changed_at
from stored_orders
union all select 'dim_customer', count(*), null, null from stored_customers
union all select 'fact_order_change', count(*), sum(amount)::decimal(20, 2), max(changed_at) from stored_changes
union all select 'dm_open_orders', count(*), sum(amount)::decimal(20, 2), max(changed_at)
from stored_orders where not is_deleted
union all select 'dm_order_as_of', count(*), sum(amount)::decimal(20, 2), null from stored_as_of
