"""DataFrame-to-DataFrame operators of the index, each made of built-in Spark functions."""
