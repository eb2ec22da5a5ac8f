with covered as (
    select files.source_file as batch, applied.* from files join applied on applied.source_file <= files.source_file
),
covered_cuts as (
    select batch, source_file, max(tx_seq) as cut from covered group by all
),
covered_orders as (
    select batch, order_id, min(tx_seq) as first_seq, bool_or(op = 'D') as is_deleted from covered group by all
),
sizes as (
    select source_file as batch,
        (select count(*) from covered_orders where batch = files.source_file) as dim_order,
        (select count(distinct [customer_id]) from covered where batch = files.source_file) as dim_customer,
        (select count(*) from covered where batch = files.source_file) as fact_order_change,
        (select count(*) from covered_orders where batch = files.source_file and not is_deleted) as dm_open_orders,
        (
            select count(order_id) from covered_cuts join covered_orders using (batch)
            where batch = files.source_file and first_seq <= cut
        ) as dm_order_as_of
    from files
)
unpivot sizes on columns(* exclude (batch)) into name model_name value row_count
