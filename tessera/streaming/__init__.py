"""Structured Streaming versions of the row-wise operators and the merges.

Stateless operators (validation, subtraction, scoring, transposition) are
plain streaming projections written to Spark's file sink, whose commit log
makes the output exactly-once across restarts.  Running column means keep
sums and a count in the streaming state store.  Merges into keyed tables
run per portion in ``foreachBatch`` against a layered table that records
the portions applied, so a portion replayed after a restart is skipped.
"""
