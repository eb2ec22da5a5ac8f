with shown as (
    select * from run_log as run
    where not exists (from run_log where run_action = 'reset' and (run_at, run_id) > (run.run_at, run.run_id))
    order by run_at desc, run_id desc limit 12
)
select row_number() over (order by run_at, run_id) as entry_no, run_id, run_at, run_action, loaded_file, passed, failed
from shown
