"""ledgerline: subscription and e-commerce analytics on Apache Spark.

Raw shop tables (users, orders, order lines, products, stock units, clickstream)
become a cleaned star schema with incremental loads and type-2 history, and
then recurring-revenue movements, churn, cohort retention, lifetime value,
RFM scores, acquisition payback, web funnels, product performance, data
quality checks and build telemetry.  Every operator is a plain function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans, prunes and pushes down across the whole chain.
"""

__version__ = "0.1.0"
