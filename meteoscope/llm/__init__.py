"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions; ``queries`` applies
them to the tables of a folder.  Intermediate tables go to the cluster's shared folder
(``spark.checkpoint.dir``), so a lost executor costs a task, not the job.
"""
