"""Jobs and reports assembled from sources, operators and sinks.

Functions taking ``(spark, data_dir)`` run on the directory of tables defined in ``eventclass.schema``. Plans with exact
results have a DuckDB SQL reference implementation in a sibling ``*_sql`` module, and the tests compare the two.
"""
