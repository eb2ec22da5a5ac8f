with usable as (
    select * from typed_records
    where bad_fields is null and op is not null and order_id is not null and tx_seq is not null
),
loaded as (
    select tx_seq, min(source_file) as loaded_from from usable semi join load_ledger using (source_file) group by tx_seq
),
effects as (
    select source_file, row_num,
        case
            when loaded_from < source_file then 'redelivered'
            when row_number() over (partition by source_file, tx_seq order by row_num) > 1 then 'repeat'
            when loaded_from is not null then 'replaces'
            else 'new'
        end as effect
    from usable left join loaded using (tx_seq)
)
select records.*, coalesce(effect, 'quarantined') as effect
from records left join effects using (source_file, row_num)
where source_file = (
    select min(file_name)[:-5] from change_files
    where suffix(file_name, '.csv') and file_name[:-5] not in (select source_file from load_ledger)
)
