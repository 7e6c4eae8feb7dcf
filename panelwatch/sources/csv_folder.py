"""Read a directory of weekly CSV files into the line format used by :mod:`panelwatch.sources.weekly_csv`.

Files are stored at ``<root>/<table>/<yyyyMMdd>.csv``, and the modification time is used as the arrival time. To keep
multiple deliveries of one path, put each under a UTC timestamp directory, such as ``<root>/20250812T0630Z``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    sort_array,
    struct,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    when,
    xxhash64,
)

from panelwatch.catalog import FEEDS
from panelwatch.functions.encodings import CODECS, decode_text
from panelwatch.functions.records import has_sound_quoting
from panelwatch.operators.rows import union_all
from panelwatch.operators.series import preceding_window
from panelwatch.operators.skew import broadcast_if_small, join_summary
from panelwatch.runtime import ScratchSpace, create_local_df
from panelwatch.sources.files import qualify_path, require_path
from panelwatch.sources.ledger import Stamps
from panelwatch.sources.tables import file_stream_reader
from panelwatch.sources.weekly_csv import is_valid_line, path_key

FILE_LINES_SCHEMA = "line_id bigint, file_path string, delivered_at timestamp, raw_line string, undecoded binary"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Number of low bits in line_id that hold the line number. The high bits hold the file ID.
_LINE_BITS = 32
_SEGMENT_LINES = 4_096


class CsvFolder:
    """CSV source for the files under ``root``, listed once. As in any Spark scan, only the listing is held in memory.

    Quoted line breaks let a record span any number of lines, unless one of those lines is a valid record by itself.
    Pass a micro-batch from :func:`stream_csv_files` as ``listing`` to read only those files. When used as a
    context manager, it deletes the intermediate tables backing :meth:`lines` on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        encoding: str = "utf-8",
        listing: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._text = _decode_value(encoding)
        self._root = qualify_path(
            spark, require_path(spark, root, "folder of CSV files")
        )
        self._scratch = ScratchSpace()
        if listing is None:
            listing = _select_file_metadata(
                spark.read.load(self._root, "binaryFile", recursiveFileLookup=True)
            )
        file_rows = listing.collect()
        files = sorted(
            (*self._delivery(path, modified), uri, size)
            for path, modified, uri, size in file_rows
        )
        self._n_files = len(files)
        self._files = create_local_df(
            spark,
            (
                (file_id, *file)
                for file_id, file in zip(
                    _assign_file_ids(path for _, path, _, _ in files), files
                )
            ),
            "file_no bigint, arrival bigint, file_path string, uri string, size bigint",
        ).withColumn("key", path_key())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.__exit__(*exc_info)

    def stamps(self) -> Stamps:
        """Fingerprint each path key from its files' IDs, arrival times and sizes, without opening the files."""
        metadata_by_key = defaultdict(list)
        for key, *metadata in sorted(
            self._files.select("key", "file_no", "arrival", "size").collect()
        ):
            metadata_by_key[key] += metadata
        return {
            key: " ".join(map(str, values)) for key, values in metadata_by_key.items()
        }

    def lines(self, keys: Collection[str] | None = None) -> DataFrame:
        """Read records from all files, or only those matching ``keys``. Large files are split across tasks.

        ``line_id`` is unique and increases within a file. Lines that cannot be decoded have their bytes
        in ``undecoded`` and a null ``raw_line``.
        """
        files = (
            self._files
            if keys is None
            else self._files.filter(col("key").isin(sorted(keys)))
        )
        lines = self._numbered_lines(files)
        multiline_records = self._scratch.materialize(
            _find_multiline_records(lines.filter(~col("good")))
        )
        merged_line_ids = multiline_records.select(
            explode(sequence("line_id", "last_id")).alias("line_id")
        )
        single_lines = lines.join(merged_line_ids, "line_id", "left_anti")
        return _with_raw_line(union_all([single_lines, multiline_records])).select(
            "line_id",
            "file_path",
            timestamp_micros("arrival").alias("delivered_at"),
            "raw_line",
            "undecoded",
        )

    def _delivery(self, path: str, modified_micros: int) -> tuple[int, str]:
        relative_path = path.removeprefix(self._root).lstrip("/")
        if match := re.fullmatch(r"(\d{8}T[\d.]+Z)/(.+)", relative_path, re.DOTALL):
            since_epoch = datetime.fromisoformat(match[1]) - datetime.fromtimestamp(
                0, UTC
            )
            return since_epoch // timedelta(microseconds=1), match[2]
        return modified_micros, relative_path

    def _numbered_lines(self, files: DataFrame) -> DataFrame:
        """Read lines and number them within each file split, offset by the line counts of the preceding splits."""
        uri = col("_metadata.file_path")
        text_df = self._spark.read.text(
            self._root, lineSep="\n", recursiveFileLookup=True
        )
        decoded = text_df.filter(
            uri.isin([file.uri for file in files.select("uri").collect()])
        ).select(
            xxhash64(uri).alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            self._text.alias("text"),
            when(self._text.isNull(), col("value").cast("binary")).alias("undecoded"),
        )
        file_lookup = files.select(
            xxhash64("uri").alias("file"), "file_no", "file_path", "arrival"
        )
        enriched = _with_raw_line(
            decoded.join(broadcast_if_small(file_lookup, self._n_files), "file")
        )
        lines = self._scratch.materialize(
            enriched.withColumn("good", is_valid_line()).drop("file", "raw_line")
        )

        splits = lines.groupBy("file_no", "split").agg(
            F.count("*").alias("n"), F.min("serial").alias("first")
        )
        n_prior = coalesce(
            F.sum("n").over(
                preceding_window(Window.partitionBy("file_no").orderBy("split"))
            ),
            lit(0),
        )
        offset = shiftleft("file_no", _LINE_BITS) + n_prior - col("first")
        offsets = self._scratch.materialize(
            splits.select("file_no", "split", offset.alias("shift"))
        )
        with_offsets = lines.join(
            broadcast_if_small(offsets, offsets.count()), ["file_no", "split"]
        )
        return with_offsets.withColumn("line_id", col("serial") + col("shift"))


def stream_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream listings of new ``<root>/<table>/*.csv`` files for :class:`CsvFolder`, without opening the files."""
    return _select_file_metadata(
        file_stream_reader(spark).load(
            f"{root}/*/*.csv", "binaryFile", _BINARY_FILE_SCHEMA
        )
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(
        "path",
        unix_micros("modificationTime").alias("modified"),
        "_metadata.file_path",
        "length",
    )


def _assign_file_ids(paths_by_arrival: Iterable[str]) -> Iterator[int]:
    """Yield unique file IDs that are stable when files are added or replaced, so stored IDs remain valid.

    The first file for a path gets an ID derived from its date and feed; all others get sequential IDs above that range.
    """
    feeds = [table.name for table in FEEDS]
    seen = set()
    fallback_ids = count(10**8 * len(FEEDS))
    for path in paths_by_arrival:
        match = path not in seen and re.fullmatch(
            rf"({'|'.join(feeds)})/([0-9]{{8}})\.csv", path
        )
        seen.add(path)
        yield (
            int(match[2]) * len(feeds) + feeds.index(match[1])
            if match
            else next(fallback_ids)
        )


def _decode_value(encoding: str) -> Column:
    if encoding not in CODECS:
        raise ValueError(f"encoding {encoding!r} is not one of {', '.join(CODECS)}")
    if encoding == "utf-8":
        return try_validate_utf8("value")
    return decode_text(col("value").cast("binary"), lit(encoding))


def _with_raw_line(lines: DataFrame) -> DataFrame:
    text = col("text")
    return lines.withColumn(
        "raw_line",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )


def _find_multiline_records(invalid_lines: DataFrame) -> DataFrame:
    """Reassemble valid multiline records, each spanning ``line_id`` to ``last_id``.

    A record runs from one line with an odd quote count to the next. Only lines that are invalid on their own
    are considered, so an unclosed quote cannot consume other lines. Text is aggregated only after the lines
    are confirmed to form one contiguous, correctly quoted record.
    """
    line_id = col("line_id")
    start_id = col("opening")
    quote = lit('"')
    parts = _with_record_start(invalid_lines.filter(col("text").isNotNull()))
    keys = ["file_path", "arrival", "opening"]
    is_start = line_id == start_id
    is_end = col("odd") & (line_id != start_id)
    balanced_line = concat_ws(
        "", when(~is_start, quote), "raw_line", when(~is_end, quote)
    )
    is_complete = (
        bool_or(is_end)
        & bool_and("sound")
        & (F.count("*") == F.max(line_id) - F.min(line_id) + 1)
    )
    validated = _with_raw_line(parts).withColumn(
        "sound", has_sound_quoting(balanced_line)
    )
    complete = validated.groupBy(*keys).agg(is_complete.alias("whole")).filter("whole")

    text = concat_ws("\n", sort_array(collect_list(struct(line_id, "text")))["text"])
    records = (
        join_summary(parts, complete, keys)
        .groupBy(*keys)
        .agg(text.alias("text"), F.max(line_id).alias("last_id"))
    )
    return _with_raw_line(records.withColumnRenamed("opening", "line_id")).filter(
        is_valid_line()
    )


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per candidate record start (``opening``).

    The candidates are the last preceding line with an odd quote count, and the line itself if its count is odd.
    Lines are partitioned into segments, with the last ``odd`` line carried forward, so no task holds a whole file.
    """
    has_odd_quotes = regexp_count("text", lit('"')) % 2 == 1
    keys = ["file_no", "segment"]
    odd_id = when(col("odd"), col("line_id"))
    segmented = lines.withColumns(
        {"segment": expr(f"line_id DIV {_SEGMENT_LINES}"), "odd": has_odd_quotes}
    )
    segments = segmented.groupBy(*keys).agg(F.max(odd_id).alias("last_odd"))
    carried_id = F.max("last_odd").over(
        preceding_window(Window.partitionBy("file_no").orderBy("segment"))
    )
    joined = segmented.join(
        segments.select(*keys, carried_id.alias("carried")).hint("merge"), keys
    )
    prev_odd = coalesce(
        F.max(odd_id).over(
            preceding_window(Window.partitionBy(*keys).orderBy("line_id"))
        ),
        "carried",
    )
    start_ids = explode(array_compact(array("before", odd_id))).alias("opening")
    return joined.withColumn("before", prev_odd).select(
        "file_path", "arrival", "line_id", "text", "odd", start_ids
    )
