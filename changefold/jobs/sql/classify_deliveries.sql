select concat(source_file, ':', row_num) as record_key, tx_seq, order_id,
    count(*) over copies as delivery_rank,
    first(record_key) over copies as applied_record_key,
    case
        when delivery_rank = 1 then 'applied'
        when tx_seq is not null and min(source_file) over copies < source_file then 'redelivered'
        else 'repeat'
    end as outcome
from order_changes window copies as (partition by tx_seq order by source_file, row_num)
