with first_deletes as (
    select distinct on (order_id) * from traceable where op = 'D' order by order_id, tx_seq
)
select order_id, deletion.tx_seq as delete_tx_seq, latest_tx_seq,
    (select count(*) from traceable where order_id = deletion.order_id and tx_seq > deletion.tx_seq) as later_changes,
    deletion.status as status_at_delete, deletion.amount as amount_at_delete,
    latest.status as current_status, latest.amount as current_amount,
    (deletion.status, deletion.amount) is distinct from (latest.status, latest.amount) as values_differ
from first_deletes as deletion join traceable_states as latest using (order_id) where latest_tx_seq > deletion.tx_seq
