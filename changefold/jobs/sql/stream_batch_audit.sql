with counted as (
    select source_file,
        (select count(*) from order_changes where source_file = files.source_file) as landed_rows,
        (select count(*) from applied where source_file = files.source_file) as applied_rows,
        (select count(*) from unstageable where source_file = files.source_file) as failing_rows
    from files
)
select *, failing_rows = 0 as passed, (sum(applied_rows) over (order by source_file))::bigint as fact_rows from counted
