"""nutrimart: clustering food products by their nutrition facts with Spark.

Profile and choose feature columns of wide product exports, load raw export files into a fact
table, publish scaled feature vectors as a Parquet mart, sweep k-means over k and score each fit
by silhouette, assign clusters in batch or as files arrive, and count words in text files.
"""
