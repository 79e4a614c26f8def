"""Restartable, incremental forms of the loading jobs, on Structured Streaming.

Landed files are read with the file source; every micro-batch is merged into a
published table (``foreachBatch``) whose rows keep their ordering columns, so
the table itself is the state: corrections years old still replace stored
values, nothing is dropped as late, and a replayed batch changes nothing.  The
stream checkpoint records which files were applied, so a restart neither loses
nor repeats a file.
"""
