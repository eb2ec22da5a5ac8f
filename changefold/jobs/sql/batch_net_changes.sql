with loaded as (
    select files.source_file as batch, order_id,
        arg_max({customer_id: customer_id, status: status, amount: amount}, tx_seq) as now,
        bool_or(op = 'D') is true as is_deleted
    from files join traceable on traceable.source_file <= files.source_file group by all
),
compared as (
    select *, lag(now) over by_batch as was, lag(is_deleted) over by_batch as was_deleted
    from loaded window by_batch as (partition by order_id order by batch)
)
select batch, order_id,
    case when was_deleted is null then 'added' when is_deleted > was_deleted then 'deleted' else 'updated' end
        as change_kind,
    was.customer_id as old_customer_id, was.status as old_status, was.amount as old_amount, now.*, is_deleted
from compared where (now, is_deleted) is distinct from (was, was_deleted)
