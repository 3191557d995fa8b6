"""Reports on churn, revenue, cohorts and customer segments."""
