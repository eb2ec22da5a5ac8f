with stored (table_name, id) as (
    select 'dim_order', order_id from stored_orders
    union all select 'dim_customer', customer_id from stored_customers
    union all select 'fact_order_change', tx_seq from stored_changes
),
upstream (table_name, id) as (
    select 'dim_order', order_id from applied
    union select 'dim_customer', customer_id from applied
    union select 'fact_order_change', tx_seq from applied
),
contents (phase, table_name) as (
    select 'stored', table_name from stored
    union all select unnest(['incremental', 'full_refresh']), table_name from upstream
    union all
    select 'incremental', table_name
    from stored
    anti join upstream on stored.table_name = upstream.table_name and stored.id is not distinct from upstream.id
),
wanted as (
    select phase, unnest(['dim_order', 'dim_customer', 'fact_order_change']) as table_name
    from (select unnest(['stored', 'incremental', 'full_refresh', 'reset']) as phase)
)
select phase, table_name, count(contents.phase) as row_count
from wanted left join contents using (phase, table_name) group by all
