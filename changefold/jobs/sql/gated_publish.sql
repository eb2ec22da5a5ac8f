with red as (
    select source_file from unstageable
    union
    select source_file from applied
    where customer_id is null or status not in ('pending', 'paid', 'shipped', 'cancelled')
),
green as (
    select source_file from files where not exists (from red where red.source_file <= files.source_file)
)
select order_id,
    unnest(arg_max({customer_id: customer_id, status: status, amount: amount, changed_at: changed_at}, tx_seq)),
    max(tx_seq) as latest_tx_seq,
    bool_or(op = 'D') as is_deleted,
    min(changed_at) filter (op = 'D') as deleted_at,
    (select max(source_file) from green) as published_through
from applied semi join green using (source_file) group by order_id
