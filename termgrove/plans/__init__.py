"""End-to-end jobs.  Each takes ``(spark, data_dir)``: the folder holding one
``<table>.parquet`` per input table, and returns the job's result DataFrame."""
