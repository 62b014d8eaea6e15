"""Standard reports and jobs for the retail chain, each a function of (spark, data_dir).

`data_dir` holds the input tables as `<name>.parquet`. Jobs that write use a temporary workspace
and return their output; call `demandflow.plans` directly to persist the tables. The `*_sql`
modules provide equivalent DuckDB queries, which the tests use as a reference.
"""
