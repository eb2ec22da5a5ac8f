select md5_number_upper(concat(customer_id, '|', order_id))::decimal(20, 0) as pair_key, customer_id, order_id,
    unnest(first({status: status, amount: amount, changed_at: changed_at} order by tx_seq desc nulls last)),
    max(tx_seq) as latest_tx_seq,
    bool_or(op = 'D') as is_deleted,
    min(changed_at) filter (op = 'D') as deleted_at
from applied group by customer_id, order_id
