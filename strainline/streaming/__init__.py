"""Structured Streaming refreshes that keep the fact table current.

Every stream reads its input table as a file stream with an explicit schema, keeps its
progress in a checkpoint folder and applies each micro-batch with ``foreachBatch``:

* ``refresh``: landed observation deliveries folded into the fact store, latest delivery
  winning per key whatever the arrival order, and optionally the strain index rewritten
  after every micro-batch;
* ``quarantine``: unusable landed rows appended to their own table (file sink, exactly once);
* ``staged``: typed staged batches checked and merged by key;
* ``responses``: fetch responses decided per (run, series) as their attempts arrive.

Each micro-batch's writes are idempotent (an ordered keyed merge, or an overwrite of a
folder named by the micro-batch id), so a micro-batch replayed after a lost executor or
a restart leaves the tables as they were.
"""
