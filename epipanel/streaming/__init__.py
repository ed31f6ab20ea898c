"""Structured Streaming forms of the load, the curation and the monitors.

Every stream reads landed files with the file source and writes through
``foreachBatch`` into the stored tables of ``sources.store``.  Progress is
kept in the query's checkpoint folder; each batch's writes are idempotent or
recorded in a ledger under the batch's id, so a restart that replays the
last batch adds nothing twice.
"""
