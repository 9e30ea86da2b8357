"""Batch jobs. Each takes ``(spark, data_dir, output_dir)``, writes files and returns a DataFrame.

If ``output_dir`` is omitted, output goes to a temporary directory with the application's lifetime.
"""
