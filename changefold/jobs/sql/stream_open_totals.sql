select status, count(*) as open_orders, coalesce(sum(amount), 0)::decimal(20, 2) as open_amount
from states where not is_deleted group by status
