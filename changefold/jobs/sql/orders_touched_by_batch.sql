select distinct on (order_id) order_id, tx_seq as latest_tx_seq, source_file as batch,
    source_file = (select max(source_file) from files) as in_last_load
from applied order by order_id, tx_seq desc nulls last
