select lag(tx_seq) over by_seq + 1 as gap_start, tx_seq - 1 as gap_end, gap_end - gap_start + 1 as missing_count,
    lag(source_file) over by_seq as file_before, source_file as file_after
from applied where tx_seq is not null window by_seq as (order by tx_seq) qualify missing_count > 0
