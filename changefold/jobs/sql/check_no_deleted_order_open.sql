select order_id, count(*) as failing_rows
from stored_orders as listed join stored_orders as deleted using (order_id)
where not listed.is_deleted and deleted.is_deleted group by order_id
