"""Reassemble CSV lines into records when quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. To avoid reading a file sequentially, it is split
into segments (the ``stretch`` column), each evaluated for both initial quote states. A scan over one summary per
segment then determines which state applies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.functions.delimited import has_unclosed_quote
from marque.plans.joins import lookup_join

LINES_PER_STRETCH = 1 << 18

_SEGMENT_KEYS = ["file_name", "stretch"]


def _with_quote_state_cases(lines: DataFrame) -> DataFrame:
    """Add ``cases``: each line's quote state if its segment starts outside quotes, and if it starts inside.

    Each case holds ``ends_inside`` (1 if the line ends inside quotes, else 0) and the record's ``first_line``, which
    is null if the record starts in an earlier segment. A line preserves the state, toggles it, or resets it to a
    fixed value. The state is therefore the parity of the quote-opening lines since the last reset.
    """
    running_window = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opens_quote = F.col("opens")
    open_count = F.col("opened")
    stays_open = has_unclosed_quote(F.concat(F.lit('"'), "line")).cast("int")
    count_at_reset = F.last(
        F.when(opens_quote == stays_open, open_count - opens_quote), ignorenulls=True
    )

    def build_case(initial_state: int) -> Column:
        def quote_state(count: Column, reset_col: str) -> Column:
            return ((count - F.coalesce(reset_col, F.lit(-initial_state))) % 2).cast(
                "int"
            )

        first_line = F.max(
            F.when(
                quote_state(open_count - opens_quote, "set_before") == 0,
                F.col("line_no"),
            )
        ).over(running_window)
        return F.struct(
            quote_state(open_count, "set_by_now").alias("ends_inside"),
            first_line.alias("first_line"),
        )

    return (
        lines.withColumn("stretch", F.floor(F.col("line_no") / LINES_PER_STRETCH))
        .withColumn("opens", has_unclosed_quote(F.col("line")).cast("int"))
        .withColumn("opened", F.sum(opens_quote).over(running_window))
        .withColumn("set_by_now", count_at_reset.over(running_window))
        .withColumn(
            "set_before",
            count_at_reset.over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            *lines.columns,
            "stretch",
            F.array(build_case(0), build_case(1)).alias("cases")
        )
    )


def _select_quote_case(previous_state: Column, cases: Column) -> Column:
    """Select the case that matches the previous segment's final quote state."""
    case = cases[previous_state["ends_inside"]]
    return case.withField(
        "first_line", F.coalesce(case["first_line"], previous_state["first_line"])
    )


def _entries(line_cases: DataFrame) -> DataFrame:
    """Return each segment's initial quote state as ``entry`` and its file's final state as ``ending``."""
    initial_states = F.array(F.struct(F.lit(0), F.lit(None))).cast(
        "array<struct<ends_inside: int, first_line: bigint>>"
    )

    def append_next_state(states: Column, segment: Column) -> Column:
        return F.array_append(
            states, _select_quote_case(F.element_at(states, -1), segment["cases"])
        )

    return (
        line_cases.groupBy(*_SEGMENT_KEYS)
        .agg(F.max_by("cases", "line_no").alias("cases"))
        .groupBy("file_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("stretch", "cases"))).alias(
                "stretches"
            )
        )
        .withColumn(
            "states", F.aggregate("stretches", initial_states, append_next_state)
        )
        .select(
            "file_name",
            F.element_at("states", -1).alias("ending"),
            F.inline(F.arrays_zip("stretches.stretch", "states")).alias(
                "stretch", "entry"
            ),
        )
        .filter(F.col("stretch").isNotNull())
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge ``(file_name, line_no, line)`` rows, split on LF only, into one row per record with its ``last_line``.

    Line breaks inside quotes are preserved, and a trailing carriage return is stripped. A line with malformed quoting
    ends its record, so later records are unaffected. A record that is unterminated at end of file is truncated to its
    first line, which is enough for it to be rejected.
    """
    line_cases = _with_quote_state_cases(lines)
    line_no = F.col("line_no")
    state = _select_quote_case(F.col("entry"), F.col("cases"))
    line_states = lookup_join(
        line_cases, _entries(line_cases), _SEGMENT_KEYS, salt_by=["line_no"]
    )
    is_single_line = (state["first_line"] == line_no) & (state["ends_inside"] == 0)
    is_unterminated_tail = (F.col("ending.ends_inside") == 1) & (
        line_no > F.col("ending.first_line")
    )
    record_lines = F.sort_array(
        F.collect_list(F.when(~is_unterminated_tail, F.struct(line_no, "line")))
    )
    # Only the lines of multiline records need another shuffle.
    multiline_records = (
        line_states.filter(~is_single_line)
        .groupBy("file_name", state["first_line"].alias("first_line"))
        .agg(F.array_join(record_lines["line"], "\n"), F.max(line_no))
    )
    records = (
        line_states.filter(is_single_line)
        .select("file_name", line_no, "line", line_no.alias("last_line"))
        .union(multiline_records)
    )
    return records.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
