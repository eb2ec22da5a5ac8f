with numbered as (
    select *, dense_rank() over (order by source_file) as file_no from order_changes
),
delayed as (
    select file_no - min(file_no) over (partition by tx_seq) as files_later from numbered where tx_seq is not null
)
select files_later, count(*) as redeliveries,
    sum(count(*)) over (order by files_later) / sum(count(*)) over () as share_so_far
from delayed where files_later > 0 group by files_later
