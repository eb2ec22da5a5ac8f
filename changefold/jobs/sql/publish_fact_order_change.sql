select tx_seq, order_id, customer_id, op, status, amount, changed_at, source_file, true as refreshed from applied
union all
select * exclude (published_at), false
from stored_changes anti join applied on stored_changes.tx_seq is not distinct from applied.tx_seq
