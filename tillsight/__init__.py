"""Customer purchase analytics on Spark.

Cleans retail sales exports, scores every customer on recency, frequency and
monetary value (RFM), assigns behavioural segments, and reports revenue
concentration, monthly cohort retention, time to second purchase and
targeting lists. Every operator is a function from DataFrame to DataFrame
built on native Spark SQL expressions, so Catalyst plans and distributes the
work.
"""

__version__ = "0.1.0"
