"""Preparation of text corpora for language-model training.

Every module holds one operator on Spark DataFrames and the ready-made job
that applies it to a folder of tables (`documents`, `labels`, `benchmark`,
`embeddings`). Intermediate results that are used more than once are written
under the cluster's shared folder (`spark.checkpoint.dir`), so a lost executor
costs only the tasks it was running.
"""
