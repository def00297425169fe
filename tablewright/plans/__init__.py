"""Domain jobs. Each public function takes ``(spark, data_dir)`` -- the folder
holding the input Parquet tables -- and returns a lazy DataFrame.  Functions
named ``write_*`` run a job end to end and write its outputs to ``out_dir``.

Beside a job, an upper-case ``*_SQL`` constant states the same result in plain
SQL over the raw tables (registered as views under their names); the tests
run it in DuckDB and compare.
"""
