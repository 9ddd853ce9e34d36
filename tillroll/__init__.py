"""tillroll: cleaning, auditing and KPI reporting for retail sales data on Apache Spark.

The library turns raw sales, product, customer, store and exchange-rate tables into typed
tables, audits them for missing, duplicate and invalid values, and computes the business
measures a sales dashboard needs. Every operator is a function over Spark DataFrames, so the
work is planned by Catalyst and runs distributed on the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
