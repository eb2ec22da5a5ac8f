with stays as (
    select * from traceable where status is not null
    qualify status is distinct from lag(status) over (partition by order_id order by tx_seq)
),
moves as (
    select order_id, status as from_status, lead(status) over history as to_status,
        (epoch_us(lead(changed_at) over history) - epoch_us(changed_at)) / 1e6 as seconds
    from stays window history as (partition by order_id order by tx_seq)
)
select from_status, to_status, count(*) as transitions, count(distinct order_id) as order_count,
    avg(seconds) filter (seconds >= 0) as mean_seconds, median(seconds) filter (seconds >= 0) as median_seconds
from moves where to_status is not null group by all
