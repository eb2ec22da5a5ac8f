with flagged as (
    select *, bool_or(op = 'D') over (partition by order_id order by tx_seq) as is_deleted from traceable
)
select request.*, tx_seq is not null as found, tx_seq as matched_tx_seq, customer_id, status, amount, is_deleted
from asof_requests as request
asof left join flagged on request.order_id = flagged.order_id and request.as_of_tx_seq >= flagged.tx_seq
