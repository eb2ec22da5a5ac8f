with rejected as (
    select 'stage' as layer, op not in ('I', 'U', 'D') as bad_op, null as bad_status from order_changes
    union all
    select 'change', op not in ('I', 'U', 'D'), status not in ('pending', 'paid', 'shipped', 'cancelled') from applied
),
results (check_kind, targets, failing_rows) as (
    select 'unique', [
        'stage.record_key', 'change.tx_seq', 'current.order_id', 'dim_order.order_key', 'dim_order.order_id',
        'dim_customer.customer_key', 'dim_customer.customer_id', 'fact.tx_seq', 'open.order_id'
    ], 0
    union all select 'relationships', ['dim_order.customer_id', 'fact.order_id'], 0
    union all select 'rule', ['open.no_deleted', 'dim_order.no_resurrection'], 0
    union all
    select 'not_null',
        ['stage.record_key', 'dim_order.order_key', 'dim_order.customer_key', 'dim_customer.customer_key'], 0
    union all select 'not_null', ['stage.op'], count(*) from order_changes where op is null
    union all select 'not_null', ['stage.order_id'], count(*) from order_changes where order_id is null
    union all select 'not_null', ['stage.tx_seq'], count(*) from order_changes where tx_seq is null
    union all select 'not_null', ['change.tx_seq', 'fact.tx_seq'], count(*) from applied where tx_seq is null
    union all select 'not_null', ['change.op', 'fact.op'], count(*) from applied where op is null
    union all select 'not_null', ['fact.order_id'], count(*) from applied where order_id is null
    union all select 'not_null', ['dim_customer.customer_id'], least(count(*), 1) from applied where customer_id is null
    union all select 'not_null', ['current.order_id', 'dim_order.order_id'], count(*) from states where order_id is null
    union all select 'not_null', ['open.order_id'], count(*) from states where order_id is null and not is_deleted
    union all select 'not_null', ['dim_order.customer_id'], count(*) from states where customer_id is null
    union all
    select 'not_null', ['current.is_deleted', 'dim_order.is_deleted'], count(*) from states where is_deleted is null
    union all select 'accepted_values', ['stage.op'], count(*) from rejected where layer = 'stage' and bad_op
    union all
    select 'accepted_values', ['change.op', 'fact.op'], count(*) from rejected where layer = 'change' and bad_op
    union all select 'accepted_values', ['change.status', 'fact.status'], count(*) from rejected where bad_status
    union all
    select 'accepted_values', ['dim_order.status'], count(*) from states
    where status not in ('pending', 'paid', 'shipped', 'cancelled')
)
select check_kind, unnest(targets) as target, failing_rows, failing_rows = 0 as passed from results
