"""Built-in jobs for the event warehouse.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use their own
schema in the shared folder and return the data read back from it. If the result can be expressed
in plain SQL, an adjacent ``.sql`` file named after the job holds a DuckDB reference query, which
the tests compare the job's output against.
"""
