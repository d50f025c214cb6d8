"""Parallel detection of record boundaries in large CSV files with multiline fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. Only a line with an odd
number of quotes changes that state, so a prefix sum of these transitions recovers it. The sum is
computed first within each file block and then across the blocks, of which there are few.

A literal quote in an unquoted field, such as an inch mark, invalidates that count. In that case,
each line is evaluated for both initial states (inside and outside quotes), and the results are
composed in the same two steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.runtime import materialize, materialized

# RFC 4180 field syntax, except that unquoted fields may contain quotes after the first character.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_UNCLOSED_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
_BLOCK_KEY = ["file", "block"]
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def lines_are_records(lines_df: DataFrame) -> bool:
    """Check whether every line in the ``value`` column can be read as a separate record.

    Returns False if any line may leave a quote open, or contains only whitespace, which a
    line-based read would skip.
    """
    line = F.col("value")
    may_be_unclosed = line.rlike(_UNCLOSED_RECORD_PATTERN) | (
        _has_odd_quotes(line) & ~line.rlike(_RECORD_PATTERN)
    )
    is_blank = line.rlike(r"\A[\x00-\x20]+\z")
    return lines_df.filter((line.contains('"') & may_be_unclosed) | is_blank).isEmpty()


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Split CSV files into ``record`` strings with an ``is_header`` flag, skipping empty lines.

    Returns None if a quote is never closed, text follows a closing quote, or a file does not start
    with its header. Such files must be read sequentially.
    """
    with materialized(_read_lines(spark, path), "csv-lines") as counted_df:
        if (records_df := _records(counted_df)) is not None:
            return records_df
        with materialized(
            _recount_quote_transitions(counted_df), "csv-lines"
        ) as recounted_df:
            return _records(recounted_df)


def _records(counted_df: DataFrame) -> DataFrame | None:
    """Build records from quote transitions. Return None on an unclosed quote or malformed line."""
    lines_df, unclosed_files_df = _with_quote_transitions(counted_df)
    if (
        not unclosed_files_df.isEmpty()
        or not lines_df.filter(~_is_well_formed()).isEmpty()
    ):
        return None
    return materialize(_merge_multiline_records(lines_df), "csv-records")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their positions and quote transitions.

    ``is_turn`` flags a transition, and ``turns`` is the running transition count within the block.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("arrival")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line"),
        _has_odd_quotes(F.col("value")).alias("is_turn"),
    )
    running_counts = {"number": F.row_number(), "turns": F.count_if("is_turn")}
    return lines_df.withColumns(
        {n: c.over(block_window) for n, c in running_counts.items()}
    ).drop("arrival")


def _recount_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Recount the transitions from :func:`_read_lines`, ignoring quotes in unquoted fields."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("number")
    file_window = Window.partitionBy("file").orderBy("block")
    line_variants = F.col("line"), F.concat(F.lit('"'), "line")
    end_states = {
        name: text.rlike(_UNCLOSED_RECORD_PATTERN)
        for name, text in zip(_QUOTE_STATE_COLUMNS, line_variants)
    }
    lines_df = _propagate_quote_state(lines_df.withColumns(end_states), block_window)

    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        *[F.max_by(n, "number").alias(n) for n in _QUOTE_STATE_COLUMNS]
    )
    begins_inside = (
        F.lag("from_outside", default=False).over(file_window).alias("begins_inside")
    )
    start_states_df = materialize(
        _propagate_quote_state(blocks_df, file_window).select(
            *_BLOCK_KEY, begins_inside
        ),
        "csv-blocks",
    )

    ends_inside = F.expr("if(begins_inside, from_inside, from_outside)")
    is_transition = ends_inside != F.coalesce(
        F.lag(ends_inside).over(block_window), "begins_inside"
    )
    flagged_df = lines_df.join(start_states_df, _BLOCK_KEY).select(
        *_BLOCK_KEY, "number", "line", is_transition.alias("is_turn")
    )
    return flagged_df.withColumn("turns", F.count_if("is_turn").over(block_window))


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state after each line or block, for both initial states.

    Each segment preserves the state, toggles it, or resets it to a fixed value. The cumulative
    state is therefore the value of the last reset with all subsequent toggles applied.
    """
    from_outside, from_inside, flipped = *map(F.col, _QUOTE_STATE_COLUMNS), F.col(
        "flipped"
    )
    segments_df = segments_df.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(window)
    end_states = [
        F.coalesce(last_reset, F.lit(begins_inside)) != flipped
        for begins_inside in (False, True)
    ]
    return segments_df.withColumns(dict(zip(_QUOTE_STATE_COLUMNS, end_states)))


def _with_quote_transitions(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with ``turns`` accumulated per file, and the files with unclosed quotes."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(F.max("turns").alias("own"))
    offsets_df = blocks_df.select(
        *_BLOCK_KEY, F.sum("own").over(preceding_blocks).alias("before")
    )
    joined_df = lines_df.join(materialize(offsets_df, "csv-blocks"), _BLOCK_KEY)
    transition_count = F.col("turns") + F.zeroifnull("before")
    files_df = blocks_df.groupBy("file").agg(F.sum("own").alias("turns"))
    return joined_df.withColumn("turns", transition_count), files_df.filter(
        _ends_in_quotes()
    )


def _has_odd_quotes(line: Column) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2 == 1


def _ends_in_quotes() -> Column:
    return F.col("turns") % 2 == 1


def _is_first_line() -> Column:
    return F.expr("block = 0 AND number = 1")


def _is_well_formed() -> Column:
    """Check that a line is valid CSV given its computed start and end quote states."""
    starts_in_quotes = _ends_in_quotes() != F.col("is_turn")
    text = F.concat_ws("", F.when(starts_in_quotes, '"'), "line")
    matches_pattern = F.when(
        _ends_in_quotes(), text.rlike(_UNCLOSED_RECORD_PATTERN)
    ).otherwise(text.rlike(_RECORD_PATTERN))
    return matches_pattern & ~(_is_first_line() & F.col("line").isin("", "\r"))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines from each opening quote transition through the closing one into a record.

    Single-line records are not shuffled.
    """
    is_multiline = _ends_in_quotes() | F.col("is_turn")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "number", "line")))[
        "line"
    ]
    multiline_df = (
        lines_df.filter(is_multiline)
        .groupBy("file", F.ceil(F.col("turns") / 2))
        .agg(
            F.array_join(sorted_lines, "\n").alias("line"),
            F.bool_or(_is_first_line()).alias("is_header"),
        )
    )
    single_line_df = lines_df.filter(~is_multiline).select(
        "line", _is_first_line().alias("is_header")
    )
    return (
        single_line_df.unionByName(multiline_df.select("line", "is_header"))
        .select(F.regexp_replace("line", r"\r\z", "").alias("record"), "is_header")
        .filter("record != ''")
    )
