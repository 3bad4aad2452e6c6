"""End-to-end jobs that run against a data directory.

Every job is a function ``job(spark, data_dir, ...)`` that returns its main result. Jobs that also
write output take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a result can be expressed in plain SQL, a DuckDB reference query named ``<JOB>_SQL`` is
defined next to the job, and the tests compare the job's output against it.
"""
