"""The index built in three restartable stages, each saved as text under a temp folder.

1. ``line_rebuild``: count the lines of every chunk of every file and save
   ``path,chunk<TAB>n_lines`` lines.
2. ``word_line_postings``: number the lines from the saved counts, tokenize,
   drop stop words and save ``word:file<TAB>n,n,...`` postings lines.
3. ``index_minimize``: merge the saved postings into ``word<TAB>entries``
   lines sorted by word, published to the output folder in one rename.

Every stage writes into a fresh ``attempt-<id>`` folder under its own stage
folder. Spark's committer writes ``_SUCCESS`` only after all files of the
attempt are in place, so an attempt without it is the partial output of an
interrupted run: a resumed run ignores it and starts a new attempt. Nothing
the job did not create in the same run is ever deleted; abandoned attempts
can be removed by the operator. The output folder only ever receives a
finished index.

Two small files make every stopping point safe. ``RUN`` is written first and
describes the input, the stop list and the options; a run with others cannot
resume. ``PUBLISHING`` names the finished index and the output folder before the
one is renamed to the other, so a run that stopped right after the rename is
known to be complete.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.parsing import chunk_count_parts, postings_value_parts
from concordia.operators import numbering, postings, tokens
from concordia.plans.postings_jobs import minimized_index
from concordia.session import file_states, list_names, path_exists, read_marker, rename, write_marker
from concordia.sinks import text as text_sink

STAGES = ("line-counts", "postings", "index")


class OtherRunError(ValueError):
    """The temp folder belongs to a run with another input, stop list or options."""


class OutputExistsError(FileExistsError):
    """The output folder exists; the index job never overwrites it."""


class StageExistsError(FileExistsError):
    """A stage folder exists and the run was not asked to resume from it."""


def require_new(spark: SparkSession, folder: str) -> None:
    """Fails before anything is written when ``folder`` already exists."""
    if path_exists(spark, folder):
        raise StageExistsError(folder)


@dataclass(frozen=True)
class StagedRun:
    """Folders of one staged index run."""

    temp: str
    output: str

    def stage_dir(self, stage: str) -> str:
        return f"{self.temp.rstrip('/')}/{stage}"

    @property
    def description(self) -> str:
        return f"{self.temp.rstrip('/')}/RUN"

    @property
    def publishing(self) -> str:
        return f"{self.temp.rstrip('/')}/PUBLISHING"


def completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first attempt folder of a stage that holds ``_SUCCESS``, if any."""
    for name in list_names(spark, stage_dir):
        if name.startswith("attempt-") and path_exists(spark, f"{stage_dir}/{name}/_SUCCESS"):
            return f"{stage_dir}/{name}"
    return None


def run_stage(
    spark: SparkSession, stage_dir: str, write: Callable[[str], None], resume: bool
) -> str:
    """Runs one stage into a fresh attempt folder, or reuses a completed one when resuming."""
    if resume:
        done = completed_attempt(spark, stage_dir)
        if done is not None:
            return done
    attempt = f"{stage_dir}/attempt-{uuid.uuid4().hex[:12]}"
    write(attempt)
    return attempt


# --- stage bodies -----------------------------------------------------------------


def _whole(parts: dict, value, columns: tuple[str, ...]) -> list:
    """The parts of a line that this job wrote itself; a malformed one fails the query."""
    bad = F.raise_error(F.concat(F.lit("malformed line in a saved stage: "), value))
    first, *rest = columns
    checked = F.when(parts["well_formed"], parts[first]).otherwise(bad)
    return [checked.alias(first), *(parts[name].alias(name) for name in rest)]


def read_chunk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved ``path,chunk<TAB>n_lines`` lines back as ``path, chunk, n_lines``."""
    value = F.col("value")
    return text_sink.read_text_values(spark, folder).select(
        *_whole(chunk_count_parts(value), value, ("path", "chunk", "n_lines"))
    )


def read_saved_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Saved postings lines back as ``word, file, lines_text, lines``."""
    value = F.col("value")
    return text_sink.read_text_values(spark, folder).select(
        *_whole(postings_value_parts(value), value, ("word", "file", "lines_text", "lines"))
    )


# The columns by which lines are dealt to tasks in stage 2.
HELD_BY = ("path", "chunk")


def indexed_words(
    lines: DataFrame, stopwords: DataFrame, chunk_counts: DataFrame, case_sensitive: bool = False
) -> DataFrame:
    """The words to index, ``word, path, file, line_no, chunk``, numbered from the saved chunk counts."""
    offsets = numbering.chunk_line_offsets(chunk_counts)
    total = chunk_counts.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0]
    dealt = lines.repartition(numbering.task_count(lines.sparkSession, total), *HELD_BY)
    numbered = numbering.number_from_counts(dealt, offsets)
    found = tokens.tokenize(numbered, keep=("path", "file", "line_no", "chunk"))
    words = found.withColumnRenamed("token", "word") if case_sensitive else tokens.lowercase_tokens(found)
    return tokens.remove_stopwords(words, stopwords)


def postings_stage(
    lines: DataFrame, stopwords: DataFrame, chunk_counts: DataFrame, case_sensitive: bool = False
) -> DataFrame:
    """Stage 2 result: ``word, file, lines``."""
    words = indexed_words(lines, stopwords, chunk_counts, case_sensitive)
    return postings.sort_posting_lines(words, held_by=HELD_BY)


def write_postings_stage(
    lines: DataFrame, stopwords: DataFrame, chunk_counts: DataFrame, out: str, case_sensitive: bool = False
) -> None:
    """Saves the result of stage 2 as text."""
    words = indexed_words(lines, stopwords, chunk_counts, case_sensitive)
    text_sink.write_posting_pieces(postings.posting_pieces(words, held_by=HELD_BY), out)


# --- the whole job -----------------------------------------------------------------


def describe_run(lines: DataFrame, stopwords: DataFrame, **options: bool) -> str:
    """Text that differs between runs whose input files, stop words or options do.

    A file that was rewritten in place differs by its size or time.
    """
    states = file_states(lines.sparkSession, lines.inputFiles())
    files = hashlib.sha256("\n".join(states).encode()).hexdigest()
    words = stopwords.agg(F.count("word"), F.sum(F.xxhash64("word").cast("decimal(38,0)"))).first()
    return json.dumps({"files": files, "stop_words": [words[0], str(words[1])], **options}, sort_keys=True)


def build_staged_index(
    spark: SparkSession,
    lines: DataFrame,
    stopwords: DataFrame,
    temp: str,
    output: str,
    resume: bool = False,
    case_sensitive: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Runs the three stages and returns the published index read back as ``word, entries``.

    ``lines`` holds the lines of the corpus as ``path, chunk, offset, line``; those
    delivered repeatedly count once, and the chunks of a file do not overlap. ``stopwords`` holds
    ``word`` and must already be loaded, so a missing list fails before
    anything is written; with ``case_sensitive`` its entries keep their case, as
    all words do. With ``single_file`` the output is one text file. Fails with
    :class:`OutputExistsError` if ``output`` exists, unless ``resume`` finds
    that this very run published it.
    """
    run = StagedRun(temp, output)
    described = describe_run(
        lines, stopwords, case_sensitive=case_sensitive, single_file=single_file
    )
    earlier = read_marker(spark, run.description) if resume else None
    if earlier is not None and earlier != described:
        raise OtherRunError(f"{temp} holds a run with another input, stop list or options")
    if path_exists(spark, output):
        announced = (read_marker(spark, run.publishing) or "").split("\n") if earlier else []
        if output in announced[1:] and not path_exists(spark, announced[0]):
            return text_sink.parse_index_text(text_sink.read_text_values(spark, output))
        raise OutputExistsError(output)
    if not resume:
        for stage in STAGES:
            require_new(spark, run.stage_dir(stage))
    if earlier is None:
        write_marker(spark, run.description, described)

    counts_dir = run_stage(
        spark,
        run.stage_dir("line-counts"),
        lambda out: text_sink.write_chunk_counts(numbering.count_chunk_lines(lines), out),
        resume,
    )

    def write_postings(out: str) -> None:
        counts = read_chunk_counts(spark, counts_dir)
        write_postings_stage(lines, stopwords, counts, out, case_sensitive)

    postings_dir = run_stage(spark, run.stage_dir("postings"), write_postings, resume)
    index_dir = run_stage(
        spark,
        run.stage_dir("index"),
        lambda out: text_sink.write_index(
            minimized_index(read_saved_postings(spark, postings_dir)), out, single_file
        ),
        resume,
    )
    write_marker(spark, run.publishing, f"{index_dir}\n{output}", replace=True)
    rename(spark, index_dir, output)
    return text_sink.parse_index_text(text_sink.read_text_values(spark, output))


def saved_chunk_counts(spark: SparkSession, lines: DataFrame, temp: str) -> DataFrame:
    """Runs stage 1 alone and returns the saved counts read back; fails if its folder exists."""
    stage = StagedRun(temp, "").stage_dir("line-counts")
    require_new(spark, stage)
    write = lambda out: text_sink.write_chunk_counts(numbering.count_chunk_lines(lines), out)
    return read_chunk_counts(spark, run_stage(spark, stage, write, resume=False))


def saved_postings(
    spark: SparkSession, lines: DataFrame, stopwords: DataFrame, temp: str
) -> DataFrame:
    """Runs stages 1 and 2 and returns the saved postings read back as ``word, file, lines``."""
    stage = StagedRun(temp, "").stage_dir("postings")
    require_new(spark, stage)
    counts = saved_chunk_counts(spark, lines, temp)
    write = lambda out: write_postings_stage(lines, stopwords, counts, out)
    folder = run_stage(spark, stage, write, resume=False)
    return read_saved_postings(spark, folder).drop("lines_text")
