"""Byte-exact index and postings text for small hand-made corpora, as folders and as tables."""

import os

import pytest
from pyspark.sql import functions as F

from concordia.operators import postings, tokens
from concordia.operators.numbering import number_lines
from concordia.sinks import text as text_sink
from concordia.sources.stopwords import read_stopword_file
from concordia.sources.text_lines import read_text_folder
from tests.conftest import write_files

CASES = {
    "basic": {
        "files": {"a.txt": "The quick fox\n\nFox, fox; dog!\n", "b.txt": "lazy dog\nthe DOG's bone"},
        "stopwords": "The\n",
        "postings": ["bone:b.txt\t2", "dog:a.txt\t3", "dog:b.txt\t2,1", "fox:a.txt\t3,3,1",
                     "lazy:b.txt\t1", "quick:a.txt\t1", "s:b.txt\t2"],
        "index": ["bone\t(b.txt,2)", "dog\t(a.txt,3),(b.txt,2,1)", "fox\t(a.txt,3,3,1)",
                  "lazy\t(b.txt,1)", "quick\t(a.txt,1)", "s\t(b.txt,2)"],
    },
    "all_33_delimiters": {
        "files": {"f": "x\"x'x,x.x(x)x[x]x?x!x#x$x%x^x&x*x+x=x_x-x x\tx\\x/x<x>x|x{x}x:x;x~x`end"},
        "stopwords": "x\n",
        "index": ["end\t(f,1)"],
    },
    "not_delimiters": {
        "files": {"f": "me@x.org 3.14\nit\u2019s a\u00a0b c\fd"},
        "stopwords": "",
        "index": ["14\t(f,1)", "3\t(f,1)", "a\u00a0b\t(f,2)", "c\fd\t(f,2)", "it\u2019s\t(f,2)",
                  "me@x\t(f,1)", "org\t(f,1)"],
    },
    "stop_entries_are_not_trimmed_or_tokenized": {
        "files": {"f": "The don't and of"},
        "stopwords": "THE\nthe\ndon't\nand \n\nof\r\n",
        "index": ["and\t(f,1)", "don\t(f,1)", "t\t(f,1)"],
    },
    "bom_and_line_endings": {
        "files": {"f": "\ufeffw\r\nw\rw\n\nw\n"},
        "stopwords": "",
        "index": ["w\t(f,5,3,2,1)"],
    },
    "numeric_lines_bytewise_files": {
        "files": {"doc_2.txt": "\nw\n\n\n\n\n\n\nw\nw", "doc_10.txt": "w"},
        "stopwords": "",
        "index": ["w\t(doc_10.txt,1),(doc_2.txt,10,9,2)"],
    },
    "packed_key_order": {
        "files": {"f": "a a1"},
        "stopwords": "",
        "postings": ["a1:f\t1", "a:f\t1"],
        "index": ["a\t(f,1)", "a1\t(f,1)"],
    },
    "unicode_case": {
        "files": {"f": "\u00c9COLE \u00e9cole Stra\u00dfe\n\u039f\u0394\u039f\u03a3.\u0391"},
        "stopwords": "",
        "index": ["stra\u00dfe\t(f,1)", "\u00e9cole\t(f,1,1)", "\u03b1\t(f,2)", "\u03bf\u03b4\u03bf\u03c2\t(f,2)"],
    },
    "awkward_file_name": {
        "files": {"my f+\u00e9%.txt": "w"},
        "stopwords": "",
        "index": ["w\t(my f+\u00e9%.txt,1)"],
    },
    "nothing_to_index": {
        "files": {"empty.txt": "", "marks.txt": "...\n\n", "stop.txt": "the"},
        "stopwords": "the\n",
        "index": [],
    },
}


def _stopwords(spark, tmp_path, text):
    path = tmp_path / "stop.list"
    path.write_bytes(text.encode("utf-8"))
    return read_stopword_file(spark, str(path))


def _index_and_postings(kept):
    sorted_postings = postings.sort_posting_lines(kept)
    index = postings.index_from_occurrences(kept)
    return sorted_postings, index


def _written(spark, tmp_path, name, write):
    out = str(tmp_path / name)
    write(out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(out, part), encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines


@pytest.mark.parametrize("case", sorted(CASES))
def test_folder_input(spark, tmp_path, case):
    spec = CASES[case]
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    write_files(str(corpus), spec["files"])
    stop = _stopwords(spark, tmp_path, spec["stopwords"])
    lines = read_text_folder(spark, str(corpus))
    numbered = number_lines(lines, F.col("chunk"), strip_bom=False)
    kept = tokens.remove_stopwords(tokens.lowercase_tokens(tokens.tokenize(numbered)), stop)
    sorted_postings, index = _index_and_postings(kept)
    got_index = _written(spark, tmp_path, "index", lambda out: text_sink.write_index(index, out))
    assert got_index == spec["index"]
    if "postings" in spec:
        got = _written(spark, tmp_path, "postings", lambda out: text_sink.write_postings(sorted_postings, out))
        assert got == spec["postings"]
