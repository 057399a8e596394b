"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write tables also take
an ``output_dir``. Throughout, *readings* are the distinct rows of ``sensor_readings``; a sensor value is *missing* if
it is null, NaN or infinite; and a *failure* is a reading whose status is exactly ``BROKEN``.

Most modules have a companion ``*_sql`` module with equivalent DuckDB queries, used as a reference in tests.
"""
