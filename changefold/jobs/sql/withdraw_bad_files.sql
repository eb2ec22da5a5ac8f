with remaining as (
    select distinct on (tx_seq) * from order_changes
    where source_file not in (select source_file from unstageable) order by tx_seq, source_file, row_num
),
old_states as (
    select order_id, latest_tx_seq as old_tx_seq, status as old_status, amount as old_amount,
        is_deleted is true as old_deleted
    from traceable_states
),
new_states as (
    select order_id, max(tx_seq) as new_tx_seq, unnest(arg_max({new_status: status, new_amount: amount}, tx_seq)),
        bool_or(op = 'D') as new_deleted
    from remaining group by order_id
)
select order_id,
    case when new_tx_seq is null then 'removed' when old_tx_seq is null then 'added' else 'changed' end as effect,
    * exclude (order_id)
from old_states full join new_states using (order_id)
where (old_tx_seq, old_status, old_amount, old_deleted)
    is distinct from (new_tx_seq, new_status, new_amount, new_deleted)
