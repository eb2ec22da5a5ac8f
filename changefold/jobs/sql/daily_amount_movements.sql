with valued as (
    select *, if(bool_or(op = 'D') over (partition by order_id order by tx_seq), 0, coalesce(amount, 0)) as worth
    from traceable
),
movements as (
    select changed_at::date as change_date,
        worth - lag(worth, 1, 0) over (partition by order_id order by tx_seq) as movement
    from valued
)
select change_date,
    sum(greatest(movement, 0))::decimal(20, 2) as increases,
    sum(least(movement, 0))::decimal(20, 2) as decreases,
    sum(movement)::decimal(20, 2) as net_amount,
    (sum(sum(movement)) over (order by change_date nulls first))::decimal(20, 2) as balance
from movements group by change_date
