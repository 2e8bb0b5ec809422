"""Jobs and reports over a data folder.

Every function here takes ``(spark, root, ...)``, where ``root`` is a folder
of ``<table>.parquet`` datasets, and returns a DataFrame.  Jobs that write
take the target paths as arguments.
"""
