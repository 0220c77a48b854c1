"""Relational operators: DataFrame in, DataFrame out.

``cleaning``       complete rows, latest rating per pair, support filters, quarantine
``kcore``          bipartite k-core, peeling trace, core numbers
``quality``        quality rules, their report and the gate
``profile``        review, rating, degree and catalog profiles; sketches
``catalog``        one title per item; items without a title
``indexing``       dense user and item dictionaries and encoding
``sampling``       hash-based splits, folds and user samples
``factorization``  ALS fitting, factor tables, scoring, RMSE and tuning
``fold_in``        factors for users a saved model does not know
``recommend``      top-N lists, titles, exposure and score range
``feed``           first arrivals, bad and late lines and upserts over the landing feed
"""
