select customers.customer_id, count(order_id) as orders_total,
    count(*) filter (not is_deleted) as orders_open,
    count(*) filter (is_deleted) as orders_deleted,
    coalesce(sum(amount) filter (not is_deleted), 0)::decimal(20, 2) as open_amount,
    max(changed_at) as last_changed_at,
    rank() over (order by open_amount desc) as amount_rank
from (select distinct customer_id from traceable) as customers
left join traceable_states on customers.customer_id is not distinct from traceable_states.customer_id
group by customers.customer_id
