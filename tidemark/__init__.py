"""tidemark: keyed event-stream analytics on Apache Spark.

Operators are plain functions from DataFrames (and Column arguments) to
DataFrames.  They cover event-time and arrival-time windows, watermarks and
late-data routing, interval and window joins, timers, login-failure patterns,
sessions, a '#'-splitting table function, and sinks for upsert tables,
key-value hashes, search indexes and message topics.  Every job is declared
with the DataFrame API so Catalyst plans it; Python runs only inside
Arrow-batched tasks where an ordered scan has no built-in operator.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]
