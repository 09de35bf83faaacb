"""Analytics transformations and jobs.

Most analyses have two parts. A transformation takes typed DataFrames with one row per key, from either the raw feeds or
stored tables, and returns a lazy DataFrame. A job takes `(spark, data_dir)`, reads only the columns that the
transformation needs, and writes any reports to `output_dir`, by default a new folder in the shared working storage.
"""
