select model_name, invocation_id, loaded_at, row_count,
    lag(row_count) over (partition by model_name order by loaded_at, invocation_id) as previous_count,
    row_count - previous_count as row_delta,
    (
        row_delta < 0 and model_name in ('dim_order', 'dim_customer', 'fact_order_change')
        and bool_or(row_count <> 0) over build
    ) is true as shrank,
    list_has_all(
        list(model_name) over build,
        ['dim_order', 'dim_customer', 'fact_order_change', 'dm_open_orders', 'dm_order_as_of']
    ) as build_complete
from model_audit window build as (partition by invocation_id)
