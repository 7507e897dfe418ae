"""Structured Streaming versions of the incremental jobs.

Each job reads a stream, and in ``foreachBatch`` writes what the micro-batch
contributes under ``batch_id=N`` of its target, replacing that folder if
the batch is run again.  Progress is kept in the checkpoint, so a restarted
stream resumes after the last committed batch and a batch that was cut off
is redone in place: no row is lost or counted twice.  Readers combine the
batch folders into the current result, so the order and grouping of arrivals
do not change it.
"""
