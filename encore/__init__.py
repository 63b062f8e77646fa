"""encore: a Spark-native star-schema ETL and listening-analytics library.

It reads a song catalog and an app activity log, matches plays to catalog
songs, stores a five-table star schema (songs, artists, users, time and the
songplays fact) as Parquet, and answers usage questions over it: the standard
reports, activity and retention metrics, data-quality audits, landing-zone
ingestion (batch and streaming), sketches, graph ranks and learned models.

Every function takes DataFrames (or a SparkSession plus paths) and returns
lazy DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
