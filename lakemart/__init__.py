"""lakemart: a retail sales mart on Spark.

Loads landed customer, product and order exports, builds a line-level sales
detail and a country-by-category summary with exact decimal arithmetic,
checks both tables before a build may be promoted to the next environment,
and answers the report's queries, all with built-in DataFrame operations.
"""

__version__ = "0.1.0"
