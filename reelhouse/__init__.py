"""reelhouse: a Spark warehouse for a video-rental chain.

It reads the chain's operational tables (from Parquet, catalog tables or
JDBC), builds a star schema of five dimensions and a rental fact, checks the
tables against their declared definitions, loads them into a warehouse schema,
keeps current-state and history tables up to date in batch and streaming
runs, and answers the chain's reporting questions, all as Spark jobs.
"""

__version__ = "0.4.0"
