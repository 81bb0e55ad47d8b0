"""Job entry points. Each reads its inputs, applies library transformations and returns a result.

Every job takes `(spark, data_dir)`, where `data_dir` contains the input tables as `<name>.parquet`.
Jobs that write output also take `output_dir`. If it is omitted, the job is a trial run and writes
to a new folder under spark.checkpoint.dir.
"""
