"""Jobs that read the tables of a data folder and return a result DataFrame.

Every public function here takes ``(spark, data_dir)``; jobs that write tables put
them below the shared work folder named by ``spark.checkpoint.dir``.
"""
