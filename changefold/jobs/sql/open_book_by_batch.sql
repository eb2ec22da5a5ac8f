select batch, status, cut as cut_tx_seq, count(*) as open_orders,
    coalesce(sum(amount), 0)::decimal(20, 2) as open_amount
from as_of join cuts using (batch) where not is_deleted group by all
