select order_id, count(*) as failing_rows, min(tx_seq) as first_delete_tx_seq
from stored_changes join stored_orders using (order_id)
where op = 'D' and not is_deleted group by order_id
