"""End-to-end jobs, grouped by domain.

Each job is a function ``job(spark, data_dir, settings=DEFAULTS)`` that reads the input tables, writes any
outputs, and returns its result as a DataFrame. Jobs that use no settings omit the last argument.
"""
