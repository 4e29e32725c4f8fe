"""aerofeat: flight-delay feature engineering and analytics on Spark.

The package turns raw flight records and daily weather readings into keyed,
timestamped feature tables, serves them by key or point-in-time, scores
flights for delay risk and answers fleet-wide questions.  Every operator is a
DataFrame-in, DataFrame-out function built from Spark's own relational
operators, so the same code runs on a laptop and on a cluster.

Layout:

- ``sources``   reading raw inputs under declared schemas, versioned tables,
                export and publishing to serving stores.
- ``functions`` column expressions: rounding rules, geodesy, route keys,
                risk arithmetic.
- ``operators`` generic relational building blocks: aggregations, nearest
                neighbour join, point-in-time join, latest-per-key, exact
                order statistics, rankings.
- ``plans``     the jobs: feature build, feature store, scoring, fleet views,
                each runnable over a folder of input tables.
- ``streaming`` incremental versions of the feature build and of scoring.

``python -m aerofeat --list`` lists the jobs; ``python -m aerofeat <job>
<data_dir>`` runs one.
"""

__version__ = "0.1.0"
