select * from traceable where tx_seq in (
    select max(tx_seq) from traceable group by order_id
    union select max(tx_seq) from traceable where op is not null group by order_id
    union select first(tx_seq order by changed_at nulls last, tx_seq) from traceable where op = 'D' group by order_id
)
