-- Unweighted means over acquisition cohorts: LTV ratio (2 dp), payback months (1 dp), predicted LTV.
select round_even(avg(ltv_to_first_order_ratio), 2) as overall_ltv_cac, round_even(avg(estimated_payback_months), 1) as overall_payback,
       avg(avg_predicted_12m_ltv) as overall_predicted
from rpt_cac_and_payback
