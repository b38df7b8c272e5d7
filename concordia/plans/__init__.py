"""End-to-end jobs over a folder of corpus tables, each a function of (spark, tables_dir)."""
