"""Continuously updated loads and reports on Structured Streaming.

Each stream reads new files of a table folder as they arrive, keeps its
progress and state in a checkpoint folder, and writes through ``foreachBatch``
into versioned tables with writes that are idempotent per batch. Stopping and
restarting with the same checkpoint folder resumes where the last committed
batch ended; a batch that is replayed after a failure changes nothing twice.
"""
