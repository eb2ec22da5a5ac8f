select tx_seq, order_id, lag(tx_seq) over history as previous_tx_seq, changed_at, source_file
from traceable window history as (partition by order_id order by tx_seq)
qualify op = 'U' and lag((customer_id, status, amount)) over history is not distinct from (customer_id, status, amount)
