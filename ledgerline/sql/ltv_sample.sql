-- 5000 buyers with positive observed and predicted LTV, in MD5 order of '<user_id>:42', with a shared plot cap.
with s as (
    select user_id, customer_segment, observed_ltv, predicted_12m_ltv
    from rpt_customer_ltv
    where completed_orders > 0 and observed_ltv > 0 and predicted_12m_ltv > 0
    order by md5(cast(user_id as varchar) || ':42'), user_id
    limit 5000
)
select s.*, (select greatest(quantile_cont(observed_ltv, 0.99), quantile_cont(predicted_12m_ltv, 0.99)) from s) as plot_cap
from s
