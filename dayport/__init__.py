"""dayport: daily table exports, file delivery and bulk loads as Spark jobs.

Every job is a plain function over DataFrames or over a folder of Parquet
tables, so any scheduler can call it with a run date.  The heavy lifting
(slicing, serializing, sizing, copying, parsing, typing and validating) runs
on executors; the driver only resolves parameters, publishes finished
folders and collects small per-partition or per-file summaries.
"""

__version__ = "0.1.0"
