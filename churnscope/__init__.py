"""Churn and retention analytics on Spark.

The package turns a subscriber extract into checked warehouse tables,
answers segment and revenue-at-risk questions, profiles the book,
engineers model features, trains and compares classifiers, picks the
outreach threshold with the highest expected profit, and scores the whole
book with risk bands, per-customer reasons and a recommended action.

Every operator takes and returns DataFrames, so Catalyst plans the work
and nothing but bounded statistics or model parameters reaches the driver.

Layout:

* ``sources``   reading and writing tables, extracts and reports
* ``functions`` Column expressions shared by many operators
* ``operators`` the analytics: quality checks, reports, profiling,
                preparation, models, evaluation, explanations, scoring
* ``plans``     multi-step jobs that write their results
* ``streaming`` Structured Streaming scoring of logged requests
* ``jobs``      one ``(spark, tables_dir) -> DataFrame`` entry per query
"""

__version__ = "0.1.0"
