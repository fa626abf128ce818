"""Whole jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)``: it reads the raw tables from
``tables_dir`` with their declared schemas and returns the job's result as a lazy DataFrame.
Jobs that publish tables or models write them below the session's ``spark.checkpoint.dir``.
"""
