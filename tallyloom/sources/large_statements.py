"""Parse statement files that are too large for a single task into statement rows.

These files are read as lines, which Spark can partition freely. However, a quoted field may contain
line breaks, so whether a line starts a record depends on all preceding lines. Since a line can only
preserve, toggle or reset the "inside quotes" state, running aggregates can compute that state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    is_valid_utf8,
    lit,
    ltrim,
    sort_array,
    struct,
    when,
)

from tallyloom.functions.text import WHITE_SPACE, strip
from tallyloom.operators.joins import prepare_lookup
from tallyloom.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.statement_files import (
    FIELD,
    FIELD_END,
    HEADER_ROW_NO,
    INSIDE_QUOTES,
    OK,
    extract_fields,
    inspect_files,
)

_CLOSING_QUOTE_PATTERN = rf'\A{INSIDE_QUOTES}"'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?!"{INSIDE_QUOTES}\z){FIELD}\|)*+"{INSIDE_QUOTES}\z'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse like ``parse_files``, from rows of ``file_path``, ``line`` and a sortable ``place``."""
    records_df = materialize(_assemble_records(lines_df))
    record = col("record")
    # Validate an excerpt that yields the same status as the whole file.
    excerpt = coalesce(
        F.min(when(~is_valid_utf8(record), record)),
        F.min(when(col("row_no") == HEADER_ROW_NO, record)),
        lit(""),
    )
    excerpts_df = records_df.groupBy("file_path").agg(
        excerpt.cast("binary").alias("content")
    )
    statuses_df = prepare_lookup(inspect_files(excerpts_df).drop("text"))
    data_records_df = records_df.filter(col("row_no") > HEADER_ROW_NO).join(
        statuses_df, "file_path"
    )
    headers_df = statuses_df.withColumn("row_no", lit(HEADER_ROW_NO).cast("long"))
    valid_df = data_records_df.filter(col("status") == OK)
    return extract_fields(valid_df.unionByName(headers_df, allowMissingColumns=True))


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Group lines into ``(file_path, row_no, record)``. Non-record lines go to an empty row 0."""
    file_groups = OrderedGroups(lines_df, ["file_path"], ["place"])
    line = col("line")
    starts_in_quotes = col("starts_inside")
    has_text = strip(line) != ""
    is_interior_line = (col("texts_before") > 0) & (col("texts_after") > 0)
    starts_record = ~starts_in_quotes & (
        has_text | (is_interior_line & ~line.isin("", "\r"))
    )
    start_flag = starts_record.cast("long")
    numbered_df = file_groups.before(
        _with_quote_state(file_groups), records_before=running_sum(start_flag)
    )

    is_record_line = starts_in_quotes | starts_record
    text = when(col("texts_before") == 0, ltrim(line, lit(WHITE_SPACE))).otherwise(line)
    parts = sort_array(
        collect_list(when(is_record_line, struct("place", text.alias("text"))))
    )
    row_no = (
        when(is_record_line, col("records_before") + start_flag)
        .otherwise(0)
        .alias("row_no")
    )
    return numbered_df.groupBy("file_path", row_no).agg(
        array_join(parts.text, "\n").alias("record")
    )


def _with_quote_state(file_groups: OrderedGroups) -> DataFrame:
    """Add each line's ``starts_inside`` quote flag and the non-blank line counts on either side."""
    line = col("line")
    non_blank_count = running_sum((strip(line) != "").cast("long"))
    closing_quote = struct(
        "place", line.rlike(_CLOSING_QUOTE_PATTERN + FIELD_END).alias("ends_field")
    )
    lookahead_df = file_groups.after(
        file_groups.rows,
        texts_after=non_blank_count,
        closing=running_min(when(line.rlike(_CLOSING_QUOTE_PATTERN), closing_quote)),
    )
    will_close = col("closing.ends_field").eqNullSafe(True)
    reopens_quote = line.rlike(
        rf"{_CLOSING_QUOTE_PATTERN}[^|]*+\|{_UNCLOSED_QUOTE_PATTERN}"
    )
    transitions_df = lookahead_df.withColumns(
        {
            "from_outside": line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}") & will_close,
            "from_inside": ~line.rlike(_CLOSING_QUOTE_PATTERN)
            | (reopens_quote & will_close),
        }
    )

    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = running_sum((from_outside & ~from_inside).cast("long"))
    counts_df = file_groups.before(
        transitions_df, texts_before=non_blank_count, flips=toggle_count
    )
    is_toggled = col("flips") % 2 == 1
    reset_state = struct("place", (from_outside != is_toggled).alias("unflipped"))
    last_reset_df = file_groups.before(
        counts_df, reset=running_max(when(from_outside == from_inside, reset_state))
    )
    return last_reset_df.withColumn(
        "starts_inside", col("reset.unflipped").eqNullSafe(True) != is_toggled
    )
