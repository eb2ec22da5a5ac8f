with headers as (
    select source_file, if(lines[1] = [''], [], lines[1]) as names,
        ['op', 'order_id', 'customer_id', 'status', 'amount', 'changed_at', 'tx_seq'] as expected,
        [name for name in expected if name not in names] as missing,
        [name for name in names if name not in expected] as extra,
        [list_position(names, name) for name in expected if name in names] as places
    from file_rows
)
select source_file,
    if(missing = [], null, array_to_string(missing, ',')) as missing_columns,
    if(extra = [], null, array_to_string(extra, ',')) as extra_columns,
    places <> list_sort(places) as reordered
from headers where names <> expected
