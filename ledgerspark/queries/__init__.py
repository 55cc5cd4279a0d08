"""Predefined queries for every job and report. Each takes ``(spark, data)`` and returns a DataFrame.

``data`` is the input table directory, or ``Workspace.as_inputs()`` to query a workspace's current state.
Queries that write are dry runs: they write to a new workspace under ``spark.checkpoint.dir`` and return
the stored output. Queries that can be expressed in plain SQL have a reference ``.sql`` file with the
same name in the same directory (see ``expected``).
"""
