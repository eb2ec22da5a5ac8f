with known as (
    select batch, order_id, unnest(arg_max({known_status: status, known_amount: amount}, tx_seq)),
        bool_or(op = 'D') is true as known_deleted
    from cuts join traceable on tx_seq <= cut and source_file <= batch group by batch, order_id
)
select batch, order_id, known_deleted is not null as was_known, known_status, known_amount, known_deleted,
    status as final_status, amount as final_amount, is_deleted is true as final_deleted
from as_of left join known using (batch, order_id)
where (known_status, known_amount, known_deleted) is distinct from (final_status, final_amount, final_deleted)
