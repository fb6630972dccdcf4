"""The named jobs. Each takes ``(spark, source_dir)`` plus keyword parameters
and returns a lazy DataFrame over the landed tables in ``source_dir``."""
