with marks as (
    select source_file,
        (select max(cut) from cuts where batch < source_file) as previous_mark,
        (select max(cut) from cuts where batch <= source_file) as watermark
    from files
)
select source_file, count(row_num) as applied_changes, min(tx_seq) as min_tx_seq, max(tx_seq) as max_tx_seq, watermark,
    count(*) filter (tx_seq < previous_mark) as late_changes,
    max(previous_mark - tx_seq) filter (tx_seq < previous_mark) as max_lag
from marks left join applied using (source_file) group by all
