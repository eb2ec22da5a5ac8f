select row_number() over (order by loaded_at desc, invocation_id, model_name) as recency, *
from model_audit qualify recency <= 200
