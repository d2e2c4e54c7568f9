"""Jobs: each function takes (spark, data_dir) and returns the job's result as a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Durable outputs
(panels, models, forecasts) are written under the session's ``spark.checkpoint.dir``.
"""
