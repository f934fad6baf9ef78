"""Order and revenue reporting on Spark.

Reads raw shop tables (regions, products, customers, order headers and order lines),
conforms them (latest order version, one row per order line, strict ISO dates, exact
decimal money) and builds revenue, product, customer, region, shipping and data-quality
reports as lazy DataFrames. See the README for the list of jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
