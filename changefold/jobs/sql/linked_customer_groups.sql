with recursive holders as (
    select distinct order_id, customer_id from traceable where customer_id is not null
),
links as (
    select distinct one.customer_id, other.customer_id as neighbour
    from holders as one join holders as other using (order_id)
),
reachable as (
    select customer_id, customer_id as reached from holders
    union
    select reachable.customer_id, neighbour from reachable join links on links.customer_id = reached
)
select customer_id, min(reached) as group_id, count(distinct reached) as group_size from reachable group by customer_id
