"""End-to-end jobs and named queries over a folder of tables.

``jobs``         the preparation job (with its quality gate) and the recommendation job
``inputs``       shared derived inputs (interactions, prepared ratings, splits, factors)
``preparation``  cleaning, support filters, k-core and quality queries
``reporting``    profiles and report tables
``modelling``    dictionaries, splits, ALS fits, scoring and tuning
``lists``        top-N lists and their reports
``feed``         batch and streaming queries over the landing feed

Every named query is a function ``(spark, tables_dir) -> DataFrame``.
"""
