with openings as (
    select distinct on (order_id) order_id, customer_id, amount, changed_at as opened_at,
        changed_at + interval 24 hour as due_at
    from traceable where op = 'I' order by order_id, tx_seq
)
select * from openings
where due_at < (select max(changed_at) from traceable) and not exists (
    from traceable
    where order_id = openings.order_id and changed_at <= due_at
        and (op = 'D' or status in ('paid', 'shipped', 'cancelled'))
)
