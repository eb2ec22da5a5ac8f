select order_id, customer_id, status, amount, changed_at from states where not is_deleted
