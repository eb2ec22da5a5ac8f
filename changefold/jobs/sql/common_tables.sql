-- Definitions that the other queries in this folder share. They favour plainness over speed.
with applied as (
    select distinct on (tx_seq) * from order_changes order by tx_seq, source_file, row_num
),
traceable as (
    select * from applied where tx_seq is not null and order_id is not null
),
states as (
    select order_id,
        unnest(first({customer_id: customer_id, status: status, amount: amount, changed_at: changed_at}
            order by tx_seq desc nulls last)),
        max(tx_seq) as latest_tx_seq,
        bool_or(op = 'D') as is_deleted,
        min(changed_at) filter (op = 'D') as deleted_at
    from applied group by order_id
),
traceable_states as (
    select order_id,
        unnest(arg_max({customer_id: customer_id, status: status, amount: amount, changed_at: changed_at}, tx_seq)),
        max(tx_seq) as latest_tx_seq,
        bool_or(op = 'D') as is_deleted
    from traceable group by order_id
),
files as (
    select distinct source_file from order_changes
),
unstageable as (
    select * from order_changes where order_id is null or tx_seq is null or op is null or op not in ('I', 'U', 'D')
),
cuts as (
    select source_file as batch, max(tx_seq) as cut from applied group by source_file
),
as_of as (
    select batch, order_id, unnest(arg_max({status: status, amount: amount}, tx_seq)), bool_or(op = 'D') as is_deleted
    from cuts join traceable on tx_seq <= cut group by batch, order_id
),
file_rows as (
    select file_name[:-5] as source_file,
        [
            [
                if(field like '"%"', replace(field[2:-2], '""', '"'), field)
                for field in regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)
            ]
            for line, line_no in regexp_extract_all(file_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)
            if line <> '' or line_no = 1
        ] as lines
    from change_files where suffix(file_name, '.csv')
),
records as (
    select source_file, row_num,
        nullif(fields[len(header) + 1 - list_position(header, 'op')], '') as op,
        nullif(fields[len(header) + 1 - list_position(header, 'order_id')], '') as order_id,
        nullif(fields[len(header) + 1 - list_position(header, 'customer_id')], '') as customer_id,
        nullif(fields[len(header) + 1 - list_position(header, 'status')], '') as status,
        nullif(fields[len(header) + 1 - list_position(header, 'amount')], '') as amount,
        nullif(fields[len(header) + 1 - list_position(header, 'changed_at')], '') as changed_at,
        nullif(fields[len(header) + 1 - list_position(header, 'tx_seq')], '') as tx_seq
    from (
        select source_file, list_reverse(lines[1]) as header,
            unnest(lines[2:]) as fields, generate_subscripts(lines[2:], 1) as row_num
        from file_rows
    )
),
typed_records as (
    select source_file, row_num, op, typed.*,
        nullif(concat_ws(',',
            if(order_id is not null and typed.order_id is null, 'order_id', null),
            if(customer_id is not null and typed.customer_id is null, 'customer_id', null),
            if(amount is not null and typed.amount is null, 'amount', null),
            if(changed_at is not null and typed.changed_at is null, 'changed_at', null),
            if(tx_seq is not null and typed.tx_seq is null, 'tx_seq', null)
        ), '') as bad_fields
    from (
        select *, {
            order_id: try_cast(regexp_extract(order_id, '^-?\d{1,18}$') as bigint),
            customer_id: try_cast(regexp_extract(customer_id, '^-?\d{1,18}$') as bigint),
            status: status,
            amount: try_cast(regexp_extract(amount, '^-?\d{1,8}(\.\d{1,2})?$') as decimal(10, 2)),
            changed_at: try_strptime(
                regexp_extract(if(changed_at like '0000%', '', changed_at), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                '%Y-%m-%dT%H:%M:%SZ'
            ),
            tx_seq: try_cast(regexp_extract(tx_seq, '^-?\d{1,18}$') as bigint)
        } as typed
        from records
    )
),
usable_records as (
    select * from typed_records
    where bad_fields is null and op is not null and order_id is not null and tx_seq is not null
)
