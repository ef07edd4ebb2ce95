"""voltaic: Spark jobs for electricity-retail trading-game logs.

The package turns raw per-game market records, tariff and wholesale run logs and
the broker message stream into analysis tables, training sets and forecasts.
Every job is a function from DataFrames (or a table folder) to a DataFrame, so
Catalyst plans the whole pipeline and the work is spread over the cluster.

Sub-packages:

- ``functions``: column expressions and schemas shared by the jobs.
- ``sources``: readers for the tables, the raw game files and the logs.
- ``operators``: the jobs themselves, grouped by area.
- ``plans``: one function per named query, taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over the message stream.
"""

__version__ = "0.1.0"
