with stays as (
    select * from traceable
    qualify status is distinct from lag(status) over (partition by order_id order by tx_seq)
),
last_stays as (
    select order_id, first(changed_at order by tx_seq desc) as status_since from stays group by order_id
),
aged as (
    select *, (epoch_us((select max(changed_at) from traceable)) - epoch_us(status_since)) // 3600000000 as age_hours
    from last_stays
)
select order_id, customer_id, status, amount, status_since, age_hours
from traceable_states join aged using (order_id)
where not is_deleted and status in ('pending', 'paid') and age_hours >= 72
