select order_id, row_number() over history as step, tx_seq, op, status, amount, changed_at,
    (bool_or(op = 'D') over history) is true and op is distinct from 'D' as after_delete,
    tx_seq = max(tx_seq) over (partition by order_id) as is_current
from traceable window history as (partition by order_id order by tx_seq)
