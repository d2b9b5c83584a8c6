"""Subscription analytics on Spark.

Composable DataFrame jobs over a paid newsletter's billing and engagement
extracts: renewal matching and reporting, promotion cohorts, subscriber
engagement, churn history, source key tests and mart publishing.

Every operator is a pure function from DataFrames to a DataFrame built from
Spark's own expressions, with an explicit evaluation date so that results are
reproducible.
"""

__version__ = "0.1.0"
