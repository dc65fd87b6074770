-- Total, new, churned, retained and expansion MRR for the six latest months of the company-wide totals.
select cohort_month, total_mrr, new_mrr, churned_mrr, retained_mrr, expansion_mrr
from churn_totals order by cohort_month desc limit 6
