"""Read delivered text files as a table of lines: ``file_path``, ``line_no``, ``delivered_at`` and ``line``."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.frames import union_all
from loanlab.sources.filesystem import SharedPath
from loanlab.sources.scratch import materialize
from loanlab.sources.tables import file_stream, has_table, read_table, stream_table

ARCHIVE_TABLE = "file_lines"

_LINE_COLUMNS = ("file_path", "line_no", "delivered_at", "line")
# Paths within a data folder that belong to Parquet tables, versioned outputs or streaming checkpoints.
_EXCLUDED_PATH_PATTERN = r"(^|/)([^/]*\.parquet(/|$)|v[0-9]{6,}/|[^/]*_progress/)"


def path_matches(glob: str, whole: bool = True) -> Column:
    """Match ``file_path``, or its suffix if ``whole`` is false, against a glob where ``*`` does not cross ``/``."""
    literals = glob.split("*")
    path = F.col("file_path")
    pattern = "[^/]*".join(map(re.escape, literals))
    # The prefix predicate is redundant, but it can be pushed down to skip Parquet row groups.
    return (
        path.startswith(literals[0]) & path.rlike(rf"\A{pattern}\z")
        if whole
        else path.rlike(rf"(\A|/){pattern}\z")
    )


def _with_file_metadata(text: DataFrame, path: Column | None = None) -> DataFrame:
    return text.select(
        (F.col("_metadata.file_path") if path is None else path).alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def with_line_numbers(lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Populate ``line_no`` on lines taken directly from a scan, optionally keeping just those that match ``only``.

    Each file block is numbered by the task that reads it and then offset by the preceding line count, so large files
    are still read in parallel. The lines are materialized in scratch storage. Archived lines are already numbered.
    """
    if "block" not in lines.columns:
        return lines if only is None else lines.filter(only)
    indexed = lines.withColumn("position", F.monotonically_increasing_id())
    if only is None:
        staged = materialize(indexed.withColumn("lines", F.lit(1)))
    else:
        # Collapse each block's non-matching lines into a single row that holds their count.
        match_columns = F.when(only, F.col("position")).alias("wanted"), F.when(
            only, F.col("line")
        ).alias("line")
        aggregates = F.count("*").alias("lines"), F.max("position").alias("position")
        staged = materialize(
            indexed.groupBy("file_path", "delivered_at", "block", *match_columns).agg(
                *aggregates
            )
        )
    blocks = staged.groupBy("file_path", "block").agg(
        F.sum("lines").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("block"))
    offsets = materialize(
        blocks.select(
            "file_path", "block", (last_line_no - F.col("last")).alias("shift")
        )
    )
    with_offsets = staged.filter(F.col("line").isNotNull()).join(
        offsets, ["file_path", "block"]
    )
    return with_offsets.withColumn(
        "line_no", F.col("position") + F.col("shift")
    ).select(*_LINE_COLUMNS)


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file during the scan, without shuffling or materializing.

    A task reads a file's lines in order, so the header is the first row of the file's first block. No built-in
    function can access the previous row of a scan, so an Arrow UDF is used. It receives one integer per line, no text.
    """

    @F.arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = pa.array([0], pa.int64())
        for files in batches:
            lagged_ids = pa.concat_arrays([previous_id, files])
            yield pc.and_(pc.not_equal(files, 0), pc.not_equal(files, lagged_ids[:-1]))
            previous_id = lagged_ids[-1:]

    file_id = F.when(
        F.col("block") == 0, F.xxhash64("file_path").bitwiseOR(1)
    ).otherwise(0)
    return (
        lines.withColumn("is_first", is_first_line.asNondeterministic()(file_id))
        .filter("NOT is_first")
        .drop("is_first")
    )


def _filter_delivered_since(lines: DataFrame, start: datetime | None) -> DataFrame:
    return lines.filter(F.col("delivered_at") >= start) if start else lines


@dataclass(frozen=True)
class ArchivedFiles:
    """Files archived in a table with one row per line. ``line_no`` is always populated."""

    table: DataFrame

    def listing(self) -> DataFrame:
        """Return each ``file_path`` and ``delivered_at`` with its ``size`` in lines."""
        return self.table.groupBy("file_path", "delivered_at").agg(
            F.count("*").alias("size")
        )

    def lines(self, since: datetime | None = None) -> DataFrame:
        """Return the lines of all files, or of those delivered at or after ``since``."""
        return _filter_delivered_since(self.table, since)

    def numbered_lines(
        self, since: datetime | None = None, only: Column | None = None
    ) -> DataFrame:
        return with_line_numbers(self.lines(since), only)


@dataclass(frozen=True)
class TextFiles:
    """Text files that match a glob. A file's modification time is used as its delivery time.

    A glob with no matches is an error unless ``optional`` is set. With ``header``, the first line of each file is
    skipped. With ``whole_folder``, the glob names a folder that is searched recursively for delivered files, and file
    paths are relative to that folder.
    """

    spark: SparkSession
    glob: str
    optional: bool = False
    header: bool = False
    whole_folder: bool = False

    def listing(self) -> DataFrame:
        """Return each ``file_path`` and ``delivered_at`` with its ``size`` in bytes, without opening any file."""
        files = self._load("binaryFile").select(
            self._path(), "modificationTime", "length"
        )
        return files.toDF("file_path", "delivered_at", "size")

    def lines(self, since: datetime | None = None) -> DataFrame:
        """Return the lines of all files, or of those delivered at or after ``since``. ``line_no`` is null."""
        return (
            _drop_header_lines(self._scan(since)) if self.header else self._scan(since)
        ).select(*_LINE_COLUMNS)

    def numbered_lines(
        self, since: datetime | None = None, only: Column | None = None
    ) -> DataFrame:
        """Like :meth:`lines`, but with ``line_no`` populated by :func:`with_line_numbers`."""
        lines = with_line_numbers(self._scan(since), only)
        return lines.filter(F.col("line_no") > 1) if self.header else lines

    def _path(self) -> Column:
        if not self.whole_folder:
            return F.col("_metadata.file_path")
        depth = SharedPath(self.spark, self.glob).depth()
        relative_path = F.regexp_replace(
            "_metadata.file_path", rf"\A[^/]*(//[^/]*)?/([^/]+/){{{depth}}}", ""
        )
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))

    def _load(self, file_format: str) -> DataFrame:
        paths = (
            []
            if self.optional and not SharedPath(self.spark, self.glob).has_matches()
            else [self.glob]
        )
        files = self.spark.read.load(
            paths, file_format, recursiveFileLookup=self.whole_folder
        )
        return (
            files.filter(~self._path().rlike(_EXCLUDED_PATH_PATTERN))
            if self.whole_folder
            else files
        )

    def _scan(self, since: datetime | None) -> DataFrame:
        return _filter_delivered_since(
            _with_file_metadata(self._load("text"), self._path()), since
        )


DeliveredFiles = ArchivedFiles | TextFiles


def delivered_files(
    spark: SparkSession,
    data_dir: str,
    glob: str,
    files: str | None = None,
    optional: bool = False,
    header: bool = False,
) -> DeliveredFiles:
    """Return the delivered files that match ``glob`` within ``data_dir``, skipping first lines if ``header`` is set.

    ``data_dir`` holds either the raw files or their archive table, ``file_lines``. If given, ``files`` is a glob of
    text files in another location to read instead.
    """
    if files is None and has_table(spark, data_dir, ARCHIVE_TABLE):
        lines = read_table(spark, data_dir, ARCHIVE_TABLE).filter(path_matches(glob))
        return ArchivedFiles(lines.filter(F.col("line_no") > 1) if header else lines)
    return TextFiles(spark, files or f"{data_dir}/{glob}", optional, header)


def all_delivered_files(spark: SparkSession, data_dir: str) -> DeliveredFiles:
    """Return all delivered files, with paths relative to ``data_dir``."""
    if has_table(spark, data_dir, ARCHIVE_TABLE):
        return ArchivedFiles(read_table(spark, data_dir, ARCHIVE_TABLE))
    return TextFiles(spark, data_dir, whole_folder=True)


def stream_lines(spark: SparkSession, data_dir: str, globs: Sequence[str]) -> DataFrame:
    """Stream the lines of :func:`delivered_files`. Apply :func:`with_line_numbers` to each micro-batch."""
    if has_table(spark, data_dir, ARCHIVE_TABLE):
        return stream_table(spark, data_dir, ARCHIVE_TABLE).filter(
            reduce(or_, map(path_matches, globs))
        )
    folders = [glob.rpartition("/")[0] for glob in globs]
    if not any(
        SharedPath(spark, f"{data_dir}/{folder}").exists() for folder in folders
    ):
        raise FileNotFoundError(
            f"{data_dir} has no table {ARCHIVE_TABLE} and none of the folders {', '.join(folders)}"
        )
    return union_all(
        _with_file_metadata(file_stream(spark).text(f"{data_dir}/{glob}"))
        for glob in globs
    )
