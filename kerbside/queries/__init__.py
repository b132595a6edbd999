"""Ready-made queries. Each takes a session and the folder of the input tables, and returns a DataFrame.

A batch query that writes tables takes a ``lake``. Without one it works in a temporary folder on the
cluster's shared storage. Next to each module, a ``_sql`` module states the same results as plain DuckDB SQL,
which the tests compare the queries with.
"""
