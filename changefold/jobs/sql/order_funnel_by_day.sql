with openings as (
    select distinct on (order_id) * from traceable where op = 'I' order by order_id, tx_seq
)
select changed_at::date as opened_on, count(*) as orders_opened,
    coalesce(sum(amount), 0)::decimal(20, 2) as opened_amount,
    count(*) filter (order_id in (select order_id from traceable where status = 'paid')) as ever_paid,
    count(*) filter (order_id in (select order_id from traceable where status = 'shipped')) as ever_shipped,
    count(*) filter (order_id in (select order_id from traceable where status = 'cancelled')) as ever_cancelled,
    count(*) filter (order_id in (select order_id from traceable where op = 'D')) as ever_deleted
from openings group by opened_on
