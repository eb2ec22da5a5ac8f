select distinct on (tx_seq) *, count(*) over (partition by tx_seq) as deliveries
from order_changes order by tx_seq, source_file, row_num
