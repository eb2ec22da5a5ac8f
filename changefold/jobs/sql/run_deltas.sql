select run_id, run_at, loaded_file, lag(run_id) over runs as previous_run_id,
    coalesce(orders_total, 0) - coalesce(lag(orders_total) over runs, 0) as orders_opened,
    coalesce(orders_deleted, 0) - coalesce(lag(orders_deleted) over runs, 0) as orders_newly_deleted,
    coalesce(redelivered_ignored, 0) - coalesce(lag(redelivered_ignored) over runs, 0) as redeliveries_ignored
from run_log where failed = 0 window runs as (order by run_at, run_id) qualify run_action <> 'reset'
