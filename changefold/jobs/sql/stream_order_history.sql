select order_id, tx_seq as valid_from_seq, lead(tx_seq) over history as valid_to_seq, status, amount,
    (bool_or(op = 'D') over history) is true as is_deleted
from traceable window history as (partition by order_id order by tx_seq)
