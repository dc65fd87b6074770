-- Buyers' count, mean and median observed LTV, mean predicted LTV and mean tenure.
select cast(count(*) as bigint) as customers, cast(sum(cast(observed_ltv as decimal(28, 6))) as double) / count(*) as avg_observed_ltv,
       median(observed_ltv) as median_observed_ltv, avg(predicted_12m_ltv) as avg_predicted_12m_ltv,
       avg(tenure_months) as avg_tenure_months
from rpt_customer_ltv where completed_orders > 0
