"""Named queries. Each takes a SparkSession and the directory containing the source tables.

Queries that write output use a new directory under the session's ``spark.checkpoint.dir`` and return the written
data. To choose the output path, call the job in ``doorstep.jobs`` or ``doorstep.streaming`` directly.
"""
