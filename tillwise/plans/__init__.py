"""Batch jobs, grouped by subject area.

A job is a function that takes a Spark session and the input data directory. Jobs that write also
take an ``output_dir``; without one, their output lasts only for the session. The ``.sql`` file next
to a job is its reference query in plain DuckDB SQL, which the tests compare the job against.
"""
