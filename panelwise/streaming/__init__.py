"""Structured Streaming jobs that keep stored tables up to date.

Each job returns a configured ``DataStreamWriter``; the caller sets the trigger and starts it. Results
can arrive weeks late and must still be counted, so no job uses a watermark. Counts over low-cardinality
keys (sites, tests, days) are kept in Spark's state store. State that grows with orders or messages
is kept in the stored table itself, which avoids unbounded state on the executors.
"""
