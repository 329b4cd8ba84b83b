"""Built-in jobs for the tables of a LiDAR archive (see ``pointframe.sources.tables``).

A job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write files or tables also accept
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
