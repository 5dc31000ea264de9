"""Streaming jobs that incrementally update a table as files arrive.

Rows can arrive months late and must all be counted, so no watermark could ever evict a key, and Spark's state store
would grow into a second copy of the table. These jobs use the stored table as their state instead: each micro-batch
is reduced independently and merged into the few partitions it affects. ``buckets`` further splits those partitions
by key hash; set it before the first run, targeting about 1 GB per partition.

Every job accepts ``every``, a trigger interval such as ``"5 minutes"``. When it is set, the job runs until stopped.
Otherwise, the job processes the available files and returns the table.
"""
