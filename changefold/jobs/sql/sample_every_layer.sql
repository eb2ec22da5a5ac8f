with layers (layer, by_text, by_number, order_id, status, amount, is_deleted) as (
    select 'landing', source_file, row_num::hugeint, order_id, status, amount, null from order_changes
    union all select 'stage', source_file || ':' || row_num, null, order_id, status, amount, null from order_changes
    union all select 'change', source_file || ':' || row_num, null, order_id, status, amount, null from applied
    union all select 'fact_order_change', null, tx_seq, order_id, status, amount, null from applied
    union all select 'current', null, order_id, order_id, status, amount, is_deleted from states
    union all select 'dm_open_orders', null, order_id, order_id, status, amount, null from states where not is_deleted
    union all select 'dm_order_as_of', batch, order_id, order_id, status, amount, is_deleted from as_of
    union all select 'dim_order', null, md5_number_upper(concat(order_id)), order_id, status, amount, is_deleted
    from states
    union all select distinct 'dim_customer', null, md5_number_upper(concat(customer_id)), null, null, null, null
    from applied
)
select layer, row_number() over (partition by layer order by by_text, by_number) as sample_no,
    coalesce(by_text || ':' || by_number, by_text, by_number::varchar) as row_key, order_id, status, amount, is_deleted
from layers
qualify sample_no <= 120
