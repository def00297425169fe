"""tablewright: table pipelines for profiling, cleaning, feature engineering,
modelling and evaluation, written as Spark DataFrame jobs.

Subpackages:
  sources    -- readers and writers (Parquet tables, CSV, delimited text, JSON lines)
  functions  -- column expressions (date repair, clock times, text tokens, distances)
  operators  -- reusable DataFrame operators (profiling, sweeps, radius joins, kNN,
                splits, encoders, metrics, outlier rules, graphs, recommenders, forecasts)
  plans      -- the domain jobs, one module per family of tables
  streaming  -- Structured Streaming jobs
"""

__version__ = "0.1.0"
