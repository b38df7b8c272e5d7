"""concordia: a line-level inverted index built from Spark DataFrame operators.

Given lines of text (a folder of files, a table of lines, or a table of whole
documents) and a stop-word list, concordia numbers the lines of every file,
splits them into lowercase words at a fixed set of delimiters, drops the stop
words and records every file and line in which each remaining word occurs.

Every step is a plain function from DataFrame to DataFrame built from
``pyspark.sql.functions``; Catalyst plans the shuffles. See README.md.
"""

__version__ = "0.1.0"
