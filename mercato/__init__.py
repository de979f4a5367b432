"""Retail feed pipelines, governed views and dashboard queries on Apache Spark.

The package loads the raw feeds of a four-department retail business (IT,
finance, HR, sales and marketing), cleans them into final tables, keeps those
tables in step with captured inserts, updates and deletes, masks protected
columns by role, exports governed snapshots to subsidiaries and answers the
dashboard and analytics queries over the result.
"""

__version__ = "0.1.0"
