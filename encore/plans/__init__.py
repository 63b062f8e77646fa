"""Jobs: each reads the delivered tables of a data folder and returns a result DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables; jobs that store tables write below the session's shared
checkpoint folder (see ``encore.workspace``).
"""
