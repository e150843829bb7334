"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``output_dir``, the warehouse directory. Rerunning a job on the
same directory resumes where it stopped. If omitted, a new scratch directory is used. Jobs that take
``batches`` split their backlog across that many commits; the result does not depend on the batch
count.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. The tests
compare their results.
"""
