"""End-to-end jobs, one package per domain.

A job takes ``(spark, data_dir)``, reads the tables defined in :mod:`fitloom.sources.tables` from that directory and
returns its result. Jobs that write files take an ``output_dir``, which defaults to a new subdirectory of the shared
directory. Jobs whose input usually arrives as files have a second entry point that takes file paths. A ``.sql`` file
next to a job contains the equivalent query in DuckDB SQL.
"""
