with waiting as (
    select min(file_name)[:-5] as next_file from change_files
    where suffix(file_name, '.csv') and file_name[:-5] not in (select source_file from load_ledger)
), runs as (
    select unnest(range(1, 4)) as run_no
), kept as (
    select distinct on (run_no, tx_seq) * from runs, usable_records, waiting
    where run_no = 3 or run_no = 2 and source_file = next_file or source_file in (select source_file from load_ledger)
    order by run_no, tx_seq, source_file, row_num
), orders as (
    select run_no, min(tx_seq) as first_seq, bool_or(op = 'D') as is_deleted from kept group by run_no, order_id
), model_rows as (
    select run_no, 'fact_order_change' as model_name from kept
    union all select run_no, 'dim_order' from orders
    union all select run_no, 'dim_customer' from (select distinct run_no, customer_id from kept)
    union all select run_no, 'dm_open_orders' from orders where not is_deleted
    union all select run_no, 'dm_order_as_of'
    from orders join (select run_no, max(tx_seq) as cut from kept group by run_no, source_file) using (run_no)
    where first_seq <= cut
), models as (
    select unnest(['fact_order_change', 'dim_order', 'dim_customer', 'dm_open_orders', 'dm_order_as_of']) as model_name
)
select run_no, model_name, count(model_rows.run_no) as audit_rows, audit_rows as exported_rows
from runs cross join models left join model_rows using (run_no, model_name)
group by run_no, model_name
