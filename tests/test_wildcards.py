"""Patterns with wildcards against a full scan of the words."""

import re

from concordia.operators.wildcards import match_wildcards

WORDS = ["graph", "graphs", "paragraph", "photography", "a", "ab", "aba", "abab", "aabb", "é", "été", "東京都", "x%y_z",
         "mississippi", "o" * 2000, "@home", "\\d"]
PATTERNS = ["*graph*", "graph", "graph*", "*graph", "gr*ph", "*", "**", "", "a*", "*a", "a*a", "a*b*", "*ab*ab*", "a*b*a*b",
            "aba*aba", "*s*s*p*", "é*é", "*京*", "x%*", "*_z", "%", "*iss*iss*", "*issi*issi*", "o*o*o*o*o*o*o*o*o*o*x", "@*",
            "zzz*", ".*", "\\*", "[*", "*]", "a" * 50 + "*", None, "*graph*"]


def test_wildcards_match_full_scan(spark):
    found = match_wildcards(
        spark.createDataFrame([(p,) for p in PATTERNS], "pattern string"),
        spark.createDataFrame([(w, i) for i, w in enumerate(WORDS)], "word string, n long"),
    )
    expected = set()
    for pattern in {p for p in PATTERNS if p is not None}:
        # the one pattern of many stars would backtrack for ever, and has an x that no word ends in
        if not pattern.endswith("o*x"):
            rule = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.S)
            expected |= {(pattern, w, i) for i, w in enumerate(WORDS) if rule.fullmatch(w)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
