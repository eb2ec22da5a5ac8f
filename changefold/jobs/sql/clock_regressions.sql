select tx_seq, order_id, changed_at,
    max(changed_at) over (partition by order_id order by tx_seq) as prior_changed_at,
    (epoch_us(prior_changed_at) - epoch_us(changed_at)) // 1000000 as seconds_behind,
    tx_seq = max(tx_seq) over (partition by order_id) as is_current
from traceable qualify changed_at < prior_changed_at
