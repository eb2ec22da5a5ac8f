select date_trunc('hour', changed_at) as hour_start,
    count(*) filter (op = 'I') as inserts,
    count(*) filter (op = 'U') as updates,
    count(*) filter (op = 'D') as deletes,
    count(*) - inserts - updates - deletes as other_ops
from applied group by hour_start
