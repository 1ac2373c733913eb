"""Batch jobs, grouped by domain.

Each package exports its jobs as functions of ``(spark, data_dir)``. A job only loads the input
tables and calls its module's DataFrame transformations, which are independent of the data source.
Jobs that publish files also take an ``output_dir``. Each package's ``sql`` module provides
reference queries in plain DuckDB SQL, which the tests compare with the job output.
"""
