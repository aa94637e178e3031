"""feedlens: customer-feedback analytics on Spark.

Loads, profiles, cleans and validates tables of sentiment-labelled posts,
reshapes them into nested documents, and answers the filter, aggregate,
ranking, full-text search, update and delete questions a customer-care team
asks of them.  Every operator is a function from Spark DataFrames to a Spark
DataFrame, written with built-in Spark expressions so that Catalyst can push
filters into the Parquet scan, prune columns and aggregate map-side.
"""

__version__ = "0.1.0"
