"""Household electricity analytics on Spark: demand, profiles, tiers, regressions and forecasts.

``sources`` reads and writes tables, ``functions`` and ``operators`` provide reusable column
expressions and DataFrame transformations, and ``models`` handles model training. ``plans`` and
``streaming`` define the jobs, each a function that takes a Spark session and an input directory.
"""

__version__ = "0.1.0"
