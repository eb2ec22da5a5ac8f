with present as (
    select file_name, min(file_name) over (partition by file_text, suffix(file_name, '.csv')) as first_name,
        list_bool_or([line <> '' for line in regexp_split_to_array(file_text, '\r?\n')[2:]]) as has_records
    from change_files
)
select file_name,
    case
        when first_name is null then 'missing_file'
        when not suffix(file_name, '.csv') then 'never_picked_up'
        when has_records and first_name < file_name then 'resent'
    end as problem,
    if(problem = 'resent', first_name, null) as original_file,
    load_no
from present full join (select source_file || '.csv' as file_name, load_no from load_ledger) using (file_name)
where problem is not null
