"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and
returns a DataFrame.  They bind the generic operators to the post tables."""
