select concat(source_file, ':', row_num) as record_key, * from applied
