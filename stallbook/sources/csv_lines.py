"""Parse CSV lines into records with built-in functions, regardless of input split boundaries.

A task cannot tell whether its first line is inside a quoted field. However, only two kinds of line
break the one-record-per-line rule: empty lines and lines with an odd number of quotes. The first
pass collects these *events* for each run (a small block of consecutive lines) and derives the run's
quote state and record offset from the preceding runs. The second pass joins each line to that
index. Only lines that belong to multiline records need to be grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RUN_BITS = 9

# A quote only opens a field at the start of that field, so stray quotes (e.g. inch marks) are safe.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}"|[^",][^,]*+)?+,)*+{_QUOTED_PATTERN}\z'
)
_FIELD_PATTERN = rf',({_QUOTED_PATTERN}"(?![^,])|[^,]*+)'

# A line with an odd quote count closes an open field. If none is open, it may or may not open one.
_EMPTY, _CLOSES, _TOGGLES = range(3)


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add the file `uri`, split offset (`part`), `line` number and `run` ID to a text source.
    Line numbers are consecutive within a split and consistent across scans of the source.
    """
    line = F.monotonically_increasing_id().alias("line")
    metadata_cols = F.col("_metadata.file_path").alias("uri"), F.col(
        "_metadata.file_block_start"
    )
    numbered = text_df.select("value", line, *metadata_cols).withColumnRenamed(
        "file_block_start", "part"
    )
    return numbered.withColumn("run", F.shiftright("line", _RUN_BITS))


def line_bytes() -> Column:
    """Return the size of a line in bytes, including its line feed."""
    return F.octet_length("value") + 1


def index_runs(lines: DataFrame) -> DataFrame:
    """Return one row per run with its `first` and `last` line, record offset (`records_before`),
    bytes read from its file (`file_bytes`), and state at the start and after each event (`marks`).
    """
    value = F.col("value")
    has_odd_quotes = (
        F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"')))
    ) % 2 == 1
    kind = F.when(
        has_odd_quotes,
        F.when(value.rlike(_UNCLOSED_QUOTE_PATTERN), _TOGGLES).otherwise(_CLOSES),
    )
    event = F.when(F.isnotnull("kind"), F.struct("line", "kind"))
    runs = (
        lines.withColumn("kind", kind.when(_is_empty_line(), _EMPTY))
        .withColumn("bytes", line_bytes())
        .groupBy("run", "part", "uri")
        .agg(
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            F.sum("bytes").alias("bytes"),
            F.sort_array(F.collect_list(event)).alias("events"),
        )
    )

    # A run preserves the quote state, flips it, or resets it to a fixed value. A run's initial state
    # is the value of the most recent reset, inverted once for each flip since then.
    file_window = Window.partitionBy("uri").orderBy("part", "run")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(if_closed == if_open, if_open.cast("int") + flips), ignorenulls=True
    )
    initial_mark = _make_state_mark(
        F.col("first") - 1, F.col("in_quotes"), F.lit(0).cast("bigint")
    )
    marks = F.array(initial_mark).cast(
        "array<struct<line:bigint,is_open:boolean,begun:bigint>>"
    )
    record_count = _count_records_started(F.col("last"), F.element_at("marks", -1))
    return (
        runs.withColumn(
            "if_closed", F.aggregate("events", F.lit(False), _is_quote_open_after)
        )
        .withColumn("if_open", F.aggregate("events", F.lit(True), _is_quote_open_after))
        .withColumn("flips", F.count_if(if_closed & ~if_open).over(preceding_window))
        .withColumn(
            "in_quotes",
            (F.zeroifnull(last_reset.over(preceding_window)) + flips) % 2 == 1,
        )
        .withColumn("marks", F.aggregate("events", marks, _append_state_mark))
        .select(
            *("run", "part", "uri", "first", "last", "marks"),
            F.zeroifnull(F.sum(record_count).over(preceding_window)).alias(
                "records_before"
            ),
            F.sum("bytes").over(full_window).alias("file_bytes"),
        )
    )


def to_records(
    lines: DataFrame, run_index: DataFrame, multiline: bool = True
) -> DataFrame:
    """Return the `path`, `record_no` and first `width` `fields` of each record, excluding headers.

    `run_index` is the output of `index_runs` plus each file's `path` and `width`. Runs with a null
    `records_before` produce no records. If no mark has an open quote, every record is a single line
    and `multiline` can be set to False to skip multiline handling.
    """
    line, value = F.col("line"), F.col("value")
    previous_mark = F.element_at(
        F.filter("marks", lambda mark: mark["line"] < line), -1
    )
    current_mark = F.element_at(
        F.filter("marks", lambda mark: mark["line"] <= line), -1
    )
    state = F.struct(
        previous_mark.alias("earlier"), current_mark["is_open"].alias("stays_open")
    )
    record_no = (
        F.col("records_before") + _count_records_started(line, F.col("earlier")) - 1
    )
    is_indexed = line.between(F.col("first"), F.col("last"))
    stale_index_error = F.raise_error(
        F.concat(F.col("uri"), F.lit(" changed or was split anew while read"))
    )
    indexed_lines = (
        lines.join(run_index, ["run", "part", "uri"], "left")
        # Use a generator so Spark does not re-evaluate the lookups in each downstream filter.
        .select("*", F.inline_outer(F.array(state)))
        .withColumn(
            "record_no", F.when(is_indexed, record_no).otherwise(stale_index_error)
        )
        .filter("record_no > 0")
    )
    is_multiline = F.coalesce(
        F.col("earlier.is_open") | F.col("stays_open"), F.lit(False)
    )
    record_cols = ["path", "record_no", "width"]
    records = indexed_lines.filter(~is_multiline & ~_is_empty_line()).select(
        *record_cols, value
    )
    if multiline:
        sorted_lines = F.sort_array(F.collect_list(F.struct("part", "line", value)))[
            "value"
        ]
        multiline_records = (
            indexed_lines.filter(is_multiline)
            .groupBy(record_cols)
            .agg(F.array_join(sorted_lines, "\n"))
        )
        records = records.union(multiline_records)
    trimmed = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    return records.withColumn("value", trimmed).select(
        "path", "record_no", _fields().alias("fields")
    )


def _is_empty_line() -> Column:
    return F.col("value").isin("", "\r")


def _is_quote_open_after(is_open: Column, event: Column) -> Column:
    opens_quote = ~is_open & (event["kind"] == _TOGGLES)
    return F.when(event["kind"] == _EMPTY, is_open).otherwise(opens_quote)


def _make_state_mark(line: Column, is_open: Column, records_started: Column) -> Column:
    """Build the parser state after a line: quote state and count of records started in the run."""
    return F.struct(
        line.alias("line"), is_open.alias("is_open"), records_started.alias("begun")
    )


def _count_records_started(line: Column, mark: Column) -> Column:
    return mark["begun"] + F.when(mark["is_open"], 0).otherwise(line - mark["line"])


def _append_state_mark(marks: Column, event: Column) -> Column:
    last_mark = F.element_at(marks, -1)
    records_started = _count_records_started(
        event["line"] - (event["kind"] == _EMPTY).cast("int"), last_mark
    )
    mark = _make_state_mark(
        event["line"],
        _is_quote_open_after(last_mark["is_open"], event),
        records_started,
    )
    return F.concat(marks, F.array(mark))


def _fields() -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    value, width = F.col("value"), F.col("width")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), value), F.lit(_FIELD_PATTERN)
    )
    parsed_fields = F.transform(F.slice(raw_fields, 1, width), unquote)
    return F.when(value.contains('"'), parsed_fields).otherwise(
        F.slice(F.split(value, ","), 1, width)
    )
