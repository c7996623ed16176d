"""Every report and job as a function of a session and a snapshot folder.

A snapshot is a folder of ``<table>.parquet`` datasets. Reports just read it. Jobs are rehearsed:
they run in full against scratch copies and return what they did, and the snapshot stays as it is.

The ``*_sql`` modules restate the results as plain DuckDB SQL, which the tests compare with.
"""
