with runs as (
    select row_number() over (order by load_no, source_file) as run_no, source_file from load_ledger
), seen as (
    select runs.run_no, op, order_id, earlier.run_no = runs.run_no as is_own,
        row_number() over copies = 1 as is_kept,
        min(earlier.source_file) over copies < earlier.source_file as is_redelivered
    from runs join runs as earlier on earlier.run_no <= runs.run_no
    join usable_records on usable_records.source_file = earlier.source_file
    window copies as (partition by runs.run_no, tx_seq order by earlier.source_file, row_num)
)
select run_no, source_file,
    count(*) filter (is_own and not is_redelivered and op = 'I') as inserts,
    count(*) filter (is_own and not is_redelivered and op = 'U') as updates,
    count(*) filter (is_own and not is_redelivered and op = 'D') as deletes,
    count(*) filter (is_own and not is_redelivered and op not in ('I', 'U', 'D')) as other_ops,
    count(*) filter (is_own and is_redelivered) as redelivered,
    count(*) filter (is_kept) as fact_rows,
    count(distinct order_id) filter (is_kept) - count(distinct order_id) filter (is_kept and op = 'D') as orders_open
from runs left join seen using (run_no)
group by run_no, source_file
