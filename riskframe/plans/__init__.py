"""Runnable jobs.

Each job takes a SparkSession and the folder that holds the tables
(``<name>.parquet`` per table) and returns its result as a DataFrame.  Jobs
that must also write outputs (quarantine, reports, stored tables) write them
under the session's shared checkpoint folder, in a new folder per run.
"""
