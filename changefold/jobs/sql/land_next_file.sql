with picked as (
    select min(file_name)[:-5] as name from change_files
    where suffix(file_name, '.csv') and file_name[:-5] not in (select source_file from load_ledger)
)
select *, source_file is not distinct from (select name from picked) as is_new
from records where source_file in (select source_file from load_ledger union select name from picked)
