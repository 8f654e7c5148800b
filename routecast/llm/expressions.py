"""String and array column expressions that scale to very long values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by these whitespace characters.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"

# Number of context characters captured on each side of a match.
CONTEXT_CHARS = 40


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer may inline a plain column into a lambda, which recomputes it for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy a predicate."""
    return F.size(F.filter(values, predicate)).cast("bigint")


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a regex, which must not match the empty string.

    Each is a struct of ``start`` and ``end`` (0-based code point offsets, end exclusive), its ``value``,
    and the context ``before`` and ``after`` it, truncated at the neighbouring matches. Offsets are
    prefix sums of the match and gap lengths, which avoids rescanning the text for each match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match_struct(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(bind_once(segment_lengths, running_sums), build_match_struct)

    def locate_matches_or_empty(values: Column) -> Column:
        match_structs = bind_once(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches_or_empty
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping (``start``, ``end``) spans in ``text`` with ``mask``.

    With starts and ends sorted independently, the text from one end to the next start is in no span.
    """

    def extract_gap(end: Column, start: Column) -> Column:
        return F.when(end <= start, F.substr(text, end + 1, start - end))

    def join_gaps(bound_spans: Column) -> Column:
        ends = F.array_prepend(F.sort_array(bound_spans.end), 0)
        starts = F.array_append(F.sort_array(bound_spans.start), F.length(text))
        gaps = F.zip_with(ends, starts, extract_gap)
        return F.when(F.size(bound_spans) > 0, F.concat_ws(mask, gaps)).otherwise(text)

    return bind_once(spans, join_gaps)


def running_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty array, in blocks because each append copies it."""
    block_size = F.greatest(F.sqrt(F.size(values)).cast("int") * 2, F.lit(32))

    def prefix_sums_from_zero(numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(F.lit(0)).cast("array<int>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def merge_blocks(blocks: Column) -> Column:
        def add_offset(sums: Column, offset: Column) -> Column:
            return F.transform(
                F.slice(sums, 2, block_size), lambda total: total + offset
            )

        offsets = prefix_sums_from_zero(
            F.transform(blocks, lambda sums: F.element_at(sums, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    starts = F.sequence(F.lit(1), F.size(values), block_size)
    blocks = F.transform(
        starts, lambda start: prefix_sums_from_zero(F.slice(values, start, block_size))
    )
    return bind_once(blocks, merge_blocks)
