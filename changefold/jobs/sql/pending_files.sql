select file_name[:-5] as source_file, modified_at,
    row_number() over (order by file_name) as queue_position,
    queue_position = 1 as is_next,
    exists (from load_ledger where load_ledger.source_file > file_name[:-5]) as sorts_before_loaded
from change_files
where suffix(file_name, '.csv') and file_name[:-5] not in (select source_file from load_ledger)
