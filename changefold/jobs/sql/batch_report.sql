with delivered as (
    select *, tx_seq is not null and min(source_file) over (partition by tx_seq) < source_file as again
    from order_changes
),
milestones as (
    select min(source_file) as first_file,
        min(source_file) filter (op is not null) as first_op_file,
        min(source_file) filter (op = 'D') as first_delete_file
    from applied group by order_id
)
select source_file, count(*) as landed_rows,
    count(*) filter (not again and op = 'I') as inserts,
    count(*) filter (not again and op = 'U') as updates,
    count(*) filter (not again and op = 'D') as deletes,
    count(*) filter (not again) - inserts - updates - deletes as other_ops,
    count(*) filter (again) as redelivered,
    (select count(*) from applied where applied.source_file <= delivered.source_file) as fact_rows,
    (
        select count(*) from milestones
        where first_op_file <= source_file and (first_delete_file <= source_file) is not true
    ) as orders_open,
    (select count(*) from milestones where first_file = source_file) as orders_added,
    (select count(*) from milestones where first_delete_file = source_file) as orders_deleted
from delivered group by source_file
