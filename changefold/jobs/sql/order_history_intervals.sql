with flagged as (
    select *, (bool_or(op = 'D') over (partition by order_id order by tx_seq)) is true as is_deleted from traceable
),
islands as (
    select *, row_number() over (partition by order_id order by tx_seq)
        - row_number() over (partition by order_id, customer_id, status, amount, is_deleted order by tx_seq) as island
    from flagged
),
runs as (
    select order_id, customer_id, status, amount, is_deleted, island, min(tx_seq) as valid_from_seq,
        first(changed_at order by tx_seq) as valid_from_at, count(*) as change_count
    from islands group by all
)
select order_id, row_number() over history as version_no, customer_id, status, amount, is_deleted, valid_from_seq,
    lead(valid_from_seq) over history as valid_to_seq, valid_from_at, change_count, valid_to_seq is null as is_current
from runs window history as (partition by order_id order by valid_from_seq)
