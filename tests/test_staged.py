"""The staged index job: command line, failure rules and resumption."""

import os

import pytest

from concordia.plans import cli, staged_index
from concordia.plans.staged_index import OutputExistsError, StageExistsError, build_staged_index
from concordia.sources.stopwords import read_stopword_file
from concordia.sources.text_lines import read_text_folder
from tests.conftest import write_files

FILES = {"a.txt": "The quick fox\n\nFox, fox; dog!\n", "b.txt": "lazy dog\nthe DOG's bone"}
INDEX = ["bone\t(b.txt,2)", "dog\t(a.txt,3),(b.txt,2,1)", "fox\t(a.txt,3,3,1)",
         "lazy\t(b.txt,1)", "quick\t(a.txt,1)", "s\t(b.txt,2)"]


def _read_index(folder):
    out = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture()
def corpus(tmp_path):
    write_files(str(tmp_path / "in"), FILES)
    (tmp_path / "stop.txt").write_text("The\n", encoding="utf-8")
    return tmp_path


def test_usage_error(spark, capsys):
    assert cli.main(["only", "three", "args"], spark=spark) == 1
    assert "usage" in capsys.readouterr().err


def test_cli_builds_index_and_refuses_existing_output(spark, corpus):
    args = [str(corpus / "in"), str(corpus / "temp"), str(corpus / "out"), str(corpus / "stop.txt")]
    assert cli.main(args, spark=spark) == 0
    assert _read_index(str(corpus / "out")) == INDEX
    names = set(os.listdir(corpus / "temp"))
    assert {"line-counts", "postings", "index", "RUN", "PUBLISHING"} <= names
    before = sorted(os.listdir(corpus / "out"))
    assert cli.main(args, spark=spark) == 1
    assert sorted(os.listdir(corpus / "out")) == before


def test_missing_stop_file_writes_nothing(spark, corpus):
    args = [str(corpus / "in"), str(corpus / "temp"), str(corpus / "out"), str(corpus / "missing.txt")]
    assert cli.main(args, spark=spark) == 1
    assert not (corpus / "temp").exists() and not (corpus / "out").exists()


def test_resume_ignores_partial_attempts(spark, corpus):
    lines = read_text_folder(spark, str(corpus / "in"))
    stop = read_stopword_file(spark, str(corpus / "stop.txt"))
    temp, out = str(corpus / "temp"), str(corpus / "out")
    partial = corpus / "temp" / "postings" / "attempt-0partial"
    partial.mkdir(parents=True)
    # A made-up half-written part file of an interrupted run, without _SUCCESS.
    (partial / "part-00000.txt").write_text("zzz:nowhere.txt\t1\n", encoding="utf-8")
    rows = build_staged_index(spark, lines, stop, temp, out, resume=True).collect()
    assert sorted(f"{r.word}\t{r.entries}" for r in rows) == INDEX
    assert _read_index(out) == INDEX
    again = build_staged_index(spark, lines, stop, temp, out, resume=True).collect()
    assert sorted(f"{r.word}\t{r.entries}" for r in again) == INDEX
    with pytest.raises(OutputExistsError):
        build_staged_index(spark, lines, stop, temp, out, resume=False)
    with pytest.raises(StageExistsError):
        build_staged_index(spark, lines, stop, temp, str(corpus / "other"), resume=False)
    assert not (corpus / "other").exists()


def test_cli_over_tables_matches_format_index(spark, data_root, tmp_path):
    from concordia.plans import text_lines_jobs as tl

    folder = os.path.join(data_root, "sf0.001")
    args = [f"{folder}/text_lines.parquet", str(tmp_path / "temp"), str(tmp_path / "out"),
            f"{folder}/stop_lists.parquet#en"]
    assert cli.main(args, spark=spark) == 0
    written = _read_index(str(tmp_path / "out"))
    expected = sorted((r.word, r.entries) for r in tl.format_index(spark, folder).collect())
    assert written == [f"{w}\t{e}" for w, e in sorted(expected, key=lambda x: x[0].encode("utf-8"))]
    assert cli.main(args[:3] + [f"{folder}/stop_lists.parquet#nosuchlist"], spark=spark) == 1


def test_hidden_names_count_below_the_input_only(spark, tmp_path):
    root = tmp_path / "_data" / ".in"
    write_files(str(root), {**FILES, "_skip.txt": "skipped", "sub/.skip/c.txt": "skipped"})
    (tmp_path / "stop.txt").write_text("The\n", encoding="utf-8")
    args = [str(root), str(tmp_path / ".work" / "_temp"), str(tmp_path / "_out"), str(tmp_path / "stop.txt")]
    assert cli.main(args, spark=spark) == 0
    assert _read_index(str(tmp_path / "_out")) == INDEX


def test_case_sensitive_and_single_file(spark, corpus):
    def run(name, *options):
        args = [str(corpus / "in"), str(corpus / f"temp-{name}"), str(corpus / name), str(corpus / "stop.txt")]
        assert cli.main([*args, *options], spark=spark) == 0
        return _read_index(str(corpus / name))

    by_case = ["DOG\t(b.txt,2)", "Fox\t(a.txt,3)", "bone\t(b.txt,2)", "dog\t(a.txt,3),(b.txt,1)", "fox\t(a.txt,3,1)",
               "lazy\t(b.txt,1)", "quick\t(a.txt,1)", "s\t(b.txt,2)", "the\t(b.txt,2)"]
    assert run("case", "--case-sensitive") == by_case
    assert run("both", "--case-sensitive", "--single-file") == by_case
    assert run("single", "--single-file") == INDEX
    for name in ("both", "single"):
        assert len([p for p in os.listdir(corpus / name) if p.startswith("part-")]) == 1


class Stopped(Exception):
    """Stands for the end of a run's process."""


@pytest.mark.parametrize("after", [False, True], ids=["before", "after"])
@pytest.mark.parametrize("step", ["write_marker", "rename", "run_stage"])
@pytest.mark.parametrize("count", [1, 2, 3])
def test_resume_from_every_stop(spark, corpus, monkeypatch, step, count, after):
    lines = read_text_folder(spark, str(corpus / "in"))
    stop = read_stopword_file(spark, str(corpus / "stop.txt"))
    temp, out = str(corpus / "temp"), str(corpus / "out")
    real, calls = getattr(staged_index, step), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == count and not after:
            raise Stopped
        result = real(*args, **kwargs)
        if len(calls) == count:
            raise Stopped
        return result

    with monkeypatch.context() as patch:
        patch.setattr(staged_index, step, stopping)
        try:
            build_staged_index(spark, lines, stop, temp, out)
        except Stopped:
            pass
    build_staged_index(spark, lines, stop, temp, out, resume=True)
    assert _read_index(out) == INDEX


def test_resume_refuses_another_stop_list(spark, corpus):
    lines = read_text_folder(spark, str(corpus / "in"))
    temp = str(corpus / "temp")
    build_staged_index(spark, lines, read_stopword_file(spark, str(corpus / "stop.txt")), temp, str(corpus / "out"))
    (corpus / "other.txt").write_text("dog\n", encoding="utf-8")
    with pytest.raises(staged_index.OtherRunError):
        other = read_stopword_file(spark, str(corpus / "other.txt"))
        build_staged_index(spark, lines, other, temp, str(corpus / "out2"), resume=True)


def test_resume_refuses_input_that_changed_in_place(spark, corpus, monkeypatch):
    args = [str(corpus / "in"), str(corpus / "temp"), str(corpus / "out"), str(corpus / "stop.txt")]

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(staged_index, "rename", stop)
        assert cli.main(args, spark=spark) == 1
    (corpus / "in" / "a.txt").write_text("other words\n", encoding="utf-8")
    assert cli.main([*args, "--resume"], spark=spark) == 1
    assert not (corpus / "out").exists()
