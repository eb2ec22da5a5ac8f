select target, bad_value, count(*) as failing_rows
from (
    select 'order_changes.op' as target, op as bad_value from order_changes
    union all select 'stored_changes.op', op from stored_changes
    union all select 'stored_changes.status', status from stored_changes
    union all select 'stored_orders.status', status from stored_orders
)
where if(target like '%.op', bad_value not in ('I', 'U', 'D'),
    bad_value not in ('pending', 'paid', 'shipped', 'cancelled'))
group by all
