"""Structured Streaming jobs over arriving files.

Each job reads a folder of arriving files with ``readStream``, processes
micro-batches with built-in operators or ``foreachBatch`` merges, and keeps
its progress in a checkpoint folder so a restart resumes where it stopped.
Every batch write is idempotent (a replayed batch rewrites the same output),
which together with the checkpoint gives exactly-once results.
"""
