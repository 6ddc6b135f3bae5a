"""Predefined queries that run the library's operators and jobs on a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; see ``revloom.schemas`` for the
tables. Jobs that write output use a new folder under ``spark.checkpoint.dir``. To write elsewhere,
call the job in ``revloom.plans`` or ``revloom.streaming`` directly.

Queries that can be expressed in SQL have a matching ``<QUERY>_SQL`` constant with a simple
reference implementation in DuckDB SQL. The tests validate each query against its reference.
"""
