"""Streaming jobs that incrementally update result tables as files arrive in the feeds.

Readings can be a month late and none may be dropped, so no watermark could ever evict Spark's
state store. The jobs keep their state in tables instead: each micro-batch is pre-aggregated and
merged into the affected keys. Spark's checkpoint records the files in each batch and each table
records the last batch it committed, so a job restarted on the same `output_dir` neither loses
nor duplicates input.

A job stops once it has processed all available input, unless it is given a trigger interval in
`every`, such as `1 minute`.
"""
