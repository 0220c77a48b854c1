"""Ratings analytics and recommendation on Spark.

The library turns large tables of user-item ratings into product
recommendations. Every public function maps DataFrames to DataFrames and
leaves the physical plan to Catalyst; only sinks, the quality gate, the
iterative k-core, dictionary building and model training run actions.

Subpackages:

* ``sources``   -- declared-schema readers and writers (reviews, catalog,
                   feed lines, factor tables, Parquet and CSV round trips).
* ``functions`` -- column expressions shared by operators (hash buckets,
                   range checks, dot products) and shared-storage helpers.
* ``operators`` -- the relational building blocks: cleaning, support
                   filters, k-core, quality rules, profiles, dictionaries,
                   splits, factor models, top-N lists and reports.
* ``plans``     -- end-to-end jobs and named queries over a folder of tables.
* ``streaming`` -- Structured Streaming jobs over the landing feed.
"""

__version__ = "0.1.0"
