"""Command line: ``python -m concordia.plans.cli INPUT TEMP OUTPUT STOPWORDS [OPTION...]``.

INPUT is a folder (or glob) of text files, or a Parquet table of lines
(``path, chunk, offset, line``) when it ends in ``.parquet``. STOPWORDS is a
text file with one entry per line, or ``<stop_lists table>.parquet#<list>``.
Stage outputs go under TEMP; the index text is published to OUTPUT, which
must not exist. Options:

``--resume``          reuse the completed stages of an earlier run with the same TEMP
``--case-sensitive``  keep the case of words and of stop-list entries
``--single-file``     write the whole index to one sorted file

Exit status: 0 on success, 1 on a usage error or any failure.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

OPTIONS = ("--resume", "--case-sensitive", "--single-file")
USAGE = f"usage: concordia INPUT TEMP OUTPUT STOPWORDS [{'] ['.join(OPTIONS)}]"


def load_input(spark: SparkSession, path: str) -> DataFrame:
    from concordia.operators.numbering import require_disjoint_chunks
    from concordia.sources.text_lines import LINE_COLUMNS, delivered_lines, read_text_folder

    if path.rstrip("/").endswith(".parquet"):
        lines = delivered_lines(spark.read.parquet(path))
        require_disjoint_chunks(lines)
        return lines
    return read_text_folder(spark, path).select(*LINE_COLUMNS)


def load_stop_list(spark: SparkSession, spec: str, case_sensitive: bool = False) -> DataFrame:
    from concordia.sources.stopwords import load_stopwords, read_stopword_file

    if "#" in spec and spec.split("#", 1)[0].rstrip("/").endswith(".parquet"):
        table, list_name = spec.split("#", 1)
        return load_stopwords(spark.read.parquet(table), list_name, case_sensitive)
    stop = read_stopword_file(spark, spec, case_sensitive)
    stop.count()
    return stop


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    chosen = {a for a in args if a.startswith("--")}
    args = [a for a in args if a not in chosen]
    if len(args) != 4 or not chosen <= set(OPTIONS):
        print(USAGE, file=sys.stderr)
        return 1
    input_path, temp, output, stop_spec = args
    from concordia.plans.staged_index import build_staged_index

    session = spark or SparkSession.builder.appName("concordia-index").getOrCreate()
    try:
        case_sensitive = "--case-sensitive" in chosen
        build_staged_index(
            session,
            load_input(session, input_path),
            load_stop_list(session, stop_spec, case_sensitive),
            temp,
            output,
            resume="--resume" in chosen,
            case_sensitive=case_sensitive,
            single_file="--single-file" in chosen,
        )
    except Exception as exc:
        print(f"concordia: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
