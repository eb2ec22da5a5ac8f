with kept as (
    select distinct on (tx_seq) * from usable_records order by tx_seq, source_file, row_num
)
select order_id,
    unnest(arg_max({customer_id: customer_id, status: status, amount: amount, changed_at: changed_at}, tx_seq)),
    max(tx_seq) as latest_tx_seq,
    bool_or(op = 'D') as is_deleted,
    min(changed_at) filter (op = 'D') as deleted_at
from kept group by order_id
