"""Query plans: each function takes (spark, data_dir) and returns a DataFrame.

Beside the Python of a query area sit ``NAME.sql`` files: DuckDB SQL over
the same raw tables stating what the query of that name returns. They are
used as independent checks of the Spark plans.
"""
