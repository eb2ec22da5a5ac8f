select row_number() over (
    order by order_id, customer_id, status, amount, changed_at, latest_tx_seq, is_deleted, deleted_at, published_at
) as sample_no, *
from stored_orders qualify sample_no <= 120
