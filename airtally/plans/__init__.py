"""Built-in jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write data also take `out_dir` for their outputs and checkpoints. When rerun with the same
`out_dir`, such a job resumes where it stopped and ingests newly landed files. A job that depends on
arrival order fails if those files are older than data it has already processed, or if it has closed
its final windows; `close=False` leaves them open. Without `out_dir`, a job uses a scratch directory
that lasts for the lifetime of the Spark application. No job writes to the data directory.

The `.sql` files next to the jobs share their names and define the expected results in DuckDB SQL.
"""
