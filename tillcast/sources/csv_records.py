"""Parallel, quote-aware splitting of arbitrarily large CSV files with headers into records.

Spark's CSV reader either splits a file at every newline, even inside quotes, or reads it in a
single task. This module instead reads blocks of lines and reassembles multiline records. Whether a
line starts inside quotes depends on all preceding lines, but a line can only preserve that state,
flip it or force it to a fixed value, and the same holds for a whole block. Each block's state
transition is therefore computed independently, and the transitions are composed per file to find
each block's start state. Quoting and field rules are defined in `functions.csv_text`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    last,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from tillcast.functions import csv_text
from tillcast.sources.scratch import ScratchResource, StagedResult, stage

TOO_MANY_FIELDS = "too_many_fields"
UNCLOSED_QUOTE = "unclosed_quote"

_BLOCK = ["file_path", "block"]
_LINE_STATE_TYPES = dict(
    place="long", ends_0="boolean", nth_0="long", ends_1="boolean", nth_1="long"
)


def read_file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read one row per `line`, with its `file_path`, file `modified_at` and `block` offset."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


@dataclass(frozen=True)
class CsvFiles(ScratchResource):
    """Staged CSV data: lines, blocks, and one row per file with its `headers`."""

    lines: StagedResult
    blocks: StagedResult
    files: StagedResult

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return each data record with its `line_no`, `fields`, `fault` and file-level columns.

        `files` may be `self.files.rows` filtered or with extra columns. Lines after an unclosed
        quote are not merged; each becomes a separate record flagged `UNCLOSED_QUOTE`.
        """
        files = self.files.rows if files is None else files
        file_blocks = files.withColumn("block", explode("blocks")).drop("blocks")
        parse_error = when(col("is_unclosed"), UNCLOSED_QUOTE).when(
            csv_text.field_counts(array("record"))[0] > size("headers"), TOO_MANY_FIELDS
        )
        return (
            _assemble_records(
                _add_line_numbers(self.lines.rows, self.blocks.rows).drop("header_end")
            )
            .join(file_blocks, _BLOCK)
            .filter("line_no > header_line")
            .withColumns({"fields": csv_text.fields_of("record"), "fault": parse_error})
        )

    def discard(self) -> None:
        """Release the staged lines, blocks and files."""
        self.lines.discard()
        self.blocks.discard()
        self.files.discard()


def split_files(lines: DataFrame, required_headers: Sequence[str]) -> CsvFiles:
    """Stage a `read_file_lines` batch, listing each file's missing required headers in `lacking`.

    Any extra columns must be constant per file. The `lacking` metric of the staged files holds
    the path and missing headers of one affected file, if there is one.
    """
    scanned_lines = stage(_scan_quote_states(lines), "csv-lines", codec="zstd")
    blocks = stage(_resolve_block_states(scanned_lines.rows), "csv-blocks")
    header_lines = _add_line_numbers(scanned_lines.rows, blocks.rows).filter(
        "header_end IS NULL OR line_no <= header_end"
    )
    blocks_per_file = blocks.rows.groupBy("file_path").agg(
        collect_list("block").alias("blocks")
    )
    files = (
        _assemble_records(header_lines)
        .groupBy(*lines.drop("block", "line").columns)
        .agg(
            F.min("line_no").alias("header_line"),
            csv_text.fields_of(min_by("record", "line_no")).alias("headers"),
        )
        .join(blocks_per_file, "file_path")
        .withColumn(
            "lacking", csv_text.absent_headers("headers", tuple(required_headers))
        )
    )
    invalid_file = F.min(when(size("lacking") > 0, struct("file_path", "lacking")))
    return CsvFiles(
        scanned_lines, blocks, stage(files, "csv-files", lacking=invalid_file)
    )


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based position in its block (`place`) and its record boundary columns.

    For each possible block start state (0 outside quotes, 1 inside), `ends_<state>` is whether the
    line ends a record, and `nth_<state>` is its position among that record's lines in the block.
    A single task reads each block sequentially, so no shuffle or sort is needed.
    """

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changed = pc.or_(
                *[pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _BLOCK]
            )
            boundaries = np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for chunk in split_by_block(batches):
            if (
                chunk_block := [chunk[key][0].as_py() for key in _BLOCK]
            ) != current_block:
                current_block = chunk_block
                offset = 0
                states = [0, 1]
                last_ends = [0, 0]
            outside = chunk["from_outside"].to_numpy()
            inside = chunk["from_inside"].to_numpy()
            row_numbers = np.arange(1, len(chunk) + 1)
            flips = np.cumsum(outside > inside)
            last_forced = np.maximum.accumulate(row_numbers * (outside == inside))
            positions = offset + row_numbers
            offset = offset + len(chunk)
            state_columns = {"place": positions}
            for start in (0, 1):
                base_states = np.append(states[start], outside + flips)
                end_states = (base_states[last_forced] + flips) % 2
                ends = np.maximum.accumulate(
                    np.append(last_ends[start], positions * (end_states == 0))
                )
                state_columns |= {
                    f"ends_{start}": end_states == 0,
                    f"nth_{start}": positions - ends[:-1],
                }
                states[start], last_ends[start] = end_states[-1], ends[-1]
            yield pa.record_batch(
                {name: chunk[name] for name in input_columns} | state_columns
            )

    input_columns = lines.columns
    still_quoted = csv_text.ends_in_quotes(concat(lit('"'), "line"))
    transitions = {
        "from_outside": csv_text.ends_in_quotes("line").cast("int"),
        "from_inside": (~col("line").contains('"') | still_quoted).cast("int"),
    }
    state_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _LINE_STATE_TYPES.items()
    )
    return lines.withColumns(transitions).mapInArrow(
        scan_batches, f"{lines.schema.toDDL()}, {state_ddl}"
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Compute each block's `start` state and `lines_before` from `_scan_quote_states` output.

    `end_before` is the last record-ending line before the block, `final_end` is the last one in
    the file, and `header_end` is the line that ends the file's first non-empty record.
    """
    has_text = ~col("line").isin("", "\r")
    aggregates = []
    for start in (0, 1):
        record_end = when(col(f"ends_{start}"), col("place"))
        aggregates.append(F.min(when(has_text, record_end)).alias(f"first_{start}"))
        aggregates.append(F.max(record_end).alias(f"last_{start}"))
    blocks = lines.groupBy(*_BLOCK).agg(count("*").alias("line_count"), *aggregates)

    from_outside, from_inside = (
        expr(f"int(NOT last_{s} <=> line_count)") for s in (0, 1)
    )
    flips = (from_outside > from_inside).cast("int")
    forced_state = when(from_outside == from_inside, from_outside)
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    first_end = expr("lines_before + if(start = 0, first_0, first_1)")
    last_end = expr("lines_before + if(start = 0, last_0, last_1)")
    return (
        _accumulate_transitions(blocks, flips, forced_state, ordered_window)
        .withColumn("start", lag(_quote_state_after(lit(0)), 1, 0).over(ordered_window))
        .withColumn(
            "lines_before", zeroifnull(F.sum("line_count").over(preceding_window))
        )
        .select(
            *_BLOCK,
            "start",
            "lines_before",
            F.max(last_end).over(preceding_window).alias("end_before"),
            F.max(last_end).over(file_window).alias("final_end"),
            F.min(first_end).over(file_window).alias("header_end"),
        )
    )


def _add_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` and the record's `first_line` to `_scan_quote_states` output."""
    line_no = expr("lines_before + place")
    line_in_record = expr("if(start = 0, nth_0, nth_1)")
    previous_end = when(line_in_record < col("place"), line_no - line_in_record)
    first_line = coalesce(previous_end, "end_before", lit(0)) + 1
    is_unclosed = line_no > zeroifnull("final_end")
    return lines.join(blocks, _BLOCK).select(
        *lines.drop(*_LINE_STATE_TYPES).columns,
        "header_end",
        line_no.alias("line_no"),
        when(is_unclosed, line_no).otherwise(first_line).alias("first_line"),
        expr("if(start = 0, ends_0, ends_1)").alias("ends_record"),
        is_unclosed.alias("is_unclosed"),
    )


def _accumulate_transitions(
    df: DataFrame, flips: Column, forced_state: Column, window: WindowSpec
) -> DataFrame:
    """Compose state transitions up to each row. A row may flip the state or set `forced_state`.

    Adds the running count of `flips` and, once a row has forced the state, the `anchor`: the
    equivalent start state that yields the correct current state when only the flips are applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base_state = last((forced_state + col("flips")) % 2, ignorenulls=True).over(
        running_window
    )
    return df.withColumn("flips", F.sum(flips).over(running_window)).withColumn(
        "anchor", base_state
    )


def _quote_state_after(start_state: Column) -> Column:
    """Return 1 if the accumulated transitions from `start_state` end inside quotes, else 0."""
    return (coalesce("anchor", start_state) + col("flips")) % 2


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per non-empty `record`. Only multiline records are shuffled."""
    is_single_line = expr("is_unclosed OR (ends_record AND line_no = first_line)")
    record_columns = lines.drop("block", "line", "line_no", "ends_record").columns
    text = array_join(sort_array(collect_list(struct("line_no", "line"))).line, "\n")
    multiline = (
        lines.filter(~is_single_line).groupBy(*record_columns).agg(F.min("block"), text)
    )
    line_without_cr = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return (
        lines.filter(is_single_line)
        .select(*record_columns, "block", "line")
        .union(multiline)
        .withColumn("record", line_without_cr)
        .filter("record != ''")
        .drop("line")
        .withColumnRenamed("first_line", "line_no")
    )
