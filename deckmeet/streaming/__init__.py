"""Structured Streaming jobs.

Each job has a ``start_*`` function, which takes a stream and an output directory and returns the running
query, and a reader for its current result. Without an ``every`` trigger interval, a job processes all available
data and stops. When restarted with the same directory, it resumes from its checkpoint.

Reports can arrive up to a week late and must still be counted, so no job sets a watermark. The resulting
unbounded state is kept in RocksDB or in stored tables, never on the heap.
"""
