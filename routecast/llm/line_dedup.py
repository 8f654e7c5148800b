"""Corpus-wide deduplication of repeated runs of lines.

Fingerprints are computed by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003): the minimum
hash is selected from every window of lines that just meets the deletion threshold. Every copy of a
run selects the same line, so only fingerprints have to be joined. Matching fingerprints serve as
seeds and are extended in both directions. Identical extensions are found by grouping rather than
pairwise comparison, so a line that occurs a billion times costs no more than a billion other lines.

Prose often has a whole paragraph on one line, which would hide a duplicate passage inside it. Each
text is therefore winnowed twice: by line, and by word for passages that meet the word threshold.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.llm.expressions import WORD_PATTERN, bind_once, indices, running_sums
from routecast.llm.frames import KEY, with_document_key, prepare_lookup
from routecast.operators.joins import splittable_join

_OUTLINE_KEY = [*KEY, "by_words"]

# Matches a word with its trailing whitespace and, at the start of a line, its leading whitespace.
_SPACED_WORD_PATTERN = r"\G\s*+\S+\s*"

# Checking this many words is usually enough to show that a window's minimum has not changed.
_PREFILTER_WORDS = 6


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a run to delete: this many whole ``lines`` or this many ``words``.

    With ``within_lines``, a run that meets the word threshold may start and end mid-line.
    """

    lines: int = 3
    words: int = 50
    within_lines: bool = True

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("A run has at least one line and one word")


MIN_RUN = RunThreshold()


def dedupe_lines(docs: DataFrame, min_run: RunThreshold = MIN_RUN) -> DataFrame:
    """Delete every run that meets ``min_run`` and also starts earlier in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_deleted_lines`` (fully deleted lines only) and
    ``n_deleted_chars``. Earlier means a lower ``doc_id`` or a lower offset in the same document, so
    the first occurrence of a passage is kept, except where it overlaps a duplicate. Lines are
    compared by their words, and passages regardless of line breaks. Blank lines neither count
    towards a run nor interrupt it; those between a deleted word and the next word are deleted too.

    Null and empty texts are unchanged. Documents without an id sort last, and different texts that
    share an id are ordered by hash. Duplicate rows count as one document and all get its result.
    Other columns are ignored, and empty input produces no rows.
    """
    rewritten_df = _rewrite_texts(docs, min_run)
    return rewritten_df.select(
        "row.doc_id", "text", "n_deleted_lines", "n_deleted_chars"
    )


def drop_repeated_lines(
    docs: DataFrame, min_run: RunThreshold = MIN_RUN, length_column: str | None = None
) -> DataFrame:
    """Apply ``dedupe_lines`` to the texts in ``docs`` and drop documents that lose all their words.

    If ``docs`` contains ``length_column``, it is set to the new length of each modified text.
    """
    row = F.col("row")
    text = F.col("text")
    is_unchanged = F.col("n_deleted_chars") == 0
    updated_row = row.withField("text", text)
    if length_column in docs.columns:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    retained_df = _rewrite_texts(docs, min_run).filter(
        is_unchanged | text.rlike(WORD_PATTERN)
    )
    return retained_df.select(
        F.when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def _rewrite_texts(docs: DataFrame, min_run: RunThreshold) -> DataFrame:
    """Return each ``row`` with its deduplicated text. If few change, only those are shuffled."""
    keyed_df = with_document_key(docs)
    text = F.col("text")
    zero = F.lit(0).cast("bigint")
    extensions_df = checkpoint(
        _extend_seeds(checkpoint(_build_outlines(keyed_df, min_run)))
    )
    runs_df = _find_later_duplicates(extensions_df).withColumn("in_words", F.lit(False))
    if min_run.within_lines:
        runs_df = runs_df.union(
            _find_duplicate_passages(keyed_df, min_run.words).withColumn(
                "in_words", F.lit(True)
            )
        )
    masks_df = checkpoint(_build_deletion_masks(runs_df))
    changed_keys_df = prepare_lookup(masks_df.select(KEY))
    changed_df = (
        splittable_join(
            keyed_df.join(changed_keys_df, KEY, "left_semi").drop("text"), masks_df, KEY
        )
        .select(
            "row",
            F.inline(F.array(bind_once(F.split("row.text", "\n"), _remaining_text))),
        )
        .withColumn("n_deleted_chars", F.length("row.text") - F.length(text))
    )
    unchanged_df = keyed_df.join(changed_keys_df, KEY, "left_anti").select(
        "row", text, zero, zero
    )
    return changed_df.union(unchanged_df)


def _build_outlines(keyed_df: DataFrame, min_run: RunThreshold) -> DataFrame:
    """Build an outline (per-line arrays) of each text, with windows sized by line count.

    Unless ``within_lines`` already covers the word threshold, a second outline has windows sized
    ``by_words``. The arrays describe the non-blank lines: their ``hashes``, their ``checks``
    (secondary hashes), the ``ends`` of the windows that start at them, and their original line
    ``numbers``, followed by a sentinel one past the last.
    """
    text = F.col("text")
    lines = F.col("lines")
    by_words = F.col("by_words")
    window_modes = F.lit([False] if min_run.within_lines else [False, True])

    def count_words(line: Column) -> Column:
        n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        return F.least(n_spaces + 1, F.lit(min_run.words))

    def secondary_hash(line: Column, i: Column) -> Column:
        """Hash single-line runs again, as they have no adjacent line to expose a hash collision."""
        return F.when(F.get("ends", i) == i, F.hash(line)).otherwise(0)

    non_blank_lines = F.array_remove(lines, "")
    line_numbers = F.array_compact(
        F.transform(lines, lambda line, i: F.when(line != "", i))
    )
    ends_by_words = bind_once(
        F.transform(non_blank_lines, count_words),
        lambda n: _window_ends(n, min_run.words),
    )
    ends_by_lines = F.filter(
        indices(F.size(non_blank_lines)), lambda end: end >= min_run.lines - 1
    )
    return (
        keyed_df.select(*KEY, _evaluate_once(_normalise_spaces(text)).alias("text"))
        .select(*KEY, _evaluate_once(F.split(text, "\n")).alias("lines"))
        .filter(F.exists(lines, lambda line: line != ""))
        .withColumn("by_words", F.explode(window_modes))
        .withColumn(
            "ends",
            _evaluate_once(F.when(by_words, ends_by_words).otherwise(ends_by_lines)),
        )
        .filter(F.size("ends") > 0)
        .select(
            *_OUTLINE_KEY,
            F.transform(non_blank_lines, _length_ranked_hash).alias("hashes"),
            F.transform(non_blank_lines, secondary_hash).alias("checks"),
            "ends",
            bind_once(
                line_numbers, lambda n: F.array_append(n, F.element_at(n, -1) + 1)
            ).alias("numbers"),
        )
    )


def _normalise_spaces(text: Column) -> Column:
    """Collapse whitespace within each line to single spaces and trim both ends of the line."""
    whitespace_checks = (
        text.contains(substring) for substring in (*"\t\x0b\x0c\r", "  ", " \n", "\n ")
    )
    normalised = F.regexp_replace(
        F.regexp_replace(text, r"[^\S\n]+", " "), " \n ?|\n ", "\n"
    )
    return F.trim(F.when(reduce(or_, whitespace_checks), normalised).otherwise(text))


def _length_ranked_hash(line: Column) -> Column:
    """Hash a line so that the top byte sorts longer lines first, as short ones repeat by chance."""
    length = F.least(F.shiftright(F.octet_length(line), 2), F.lit(127)).cast("bigint")
    return F.shiftrightunsigned(F.xxhash64(line), 8) - F.shiftleft(length, 56)


def _window_ends(word_counts: Column, min_words: int) -> Column:
    """Return where the shortest run of at least ``min_words`` from each line ends, if it exists."""

    def find_ends(word_to_line: Column) -> Column:
        def find_end(cumulative_count: Column, word_count: Column) -> Column:
            return F.get(word_to_line, cumulative_count - word_count + (min_words - 1))

        return F.array_compact(
            F.zip_with(running_sums(word_counts), word_counts, find_end)
        )

    return bind_once(
        F.flatten(F.transform(word_counts, lambda n, i: F.array_repeat(i, n))),
        find_ends,
    )


def _min_hash_position(start: Column) -> Column:
    """Return the position of the minimum hash in an outline's window; the leftmost on ties."""
    window = F.slice("hashes", start + 1, F.col("ends")[start] - start + 1)
    return start + F.array_position(window, F.array_min(window)).cast("int") - 1


def _find_seeds(outlines_df: DataFrame) -> DataFrame:
    """Find each outline's ``seeds``: the first window to select each repeated fingerprint.

    Windows are exploded into rows, here and in ``_extend_seeds``, because a slice inside a lambda
    copies the whole array.
    """
    start, position, hashes = map(F.col, ("start", "position", "hashes"))
    min_entered_window = position > F.get("ends", start - 1)
    previous_min_evicted = F.get(hashes, start - 1) <= hashes[position]
    fingerprints_df = (
        outlines_df.withColumn("start", F.explode(indices(F.size("ends"))))
        .withColumn("position", _evaluate_once(_min_hash_position(start)))
        .filter((start == 0) | min_entered_window | previous_min_evicted)
        .select(*_OUTLINE_KEY, start, hashes[position].alias("fingerprint"))
    )
    repeated_df = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matched_df = splittable_join(fingerprints_df, repeated_df, ["fingerprint"])
    return matched_df.groupBy(_OUTLINE_KEY).agg(F.collect_set(start).alias("seeds"))


def _extend_seeds(outlines_df: DataFrame) -> DataFrame:
    """Extend each seed into runs, each with a ``first`` and ``last`` line and a ``content`` hash.

    Runs extend back to the start of each window that selected the seed, and forward to just before
    the end of the next window. A longer match is a chain of such runs, so it is fully covered.
    """
    start, end, ends, line_numbers = map(F.col, ("start", "end", "ends", "numbers"))
    before_next_end = F.coalesce(F.get(ends, start + 1), F.size("hashes")) - 1
    run_slices = (
        F.slice(name, start + 1, end - start + 1) for name in ("hashes", "checks")
    )
    return (
        splittable_join(outlines_df, _find_seeds(outlines_df), _OUTLINE_KEY)
        .withColumn("seed", F.explode("seeds"))
        .withColumn("position", _min_hash_position(F.col("seed")))
        .withColumn(
            "start",
            F.explode(F.sequence("seed", F.least("position", F.size(ends) - 1))),
        )
        .filter(_min_hash_position(start) == F.col("position"))
        .withColumn(
            "end",
            F.explode(
                F.sequence(ends[start], F.greatest(ends[start], before_next_end))
            ),
        )
        .select(
            *_OUTLINE_KEY,
            F.hash(F.col("hashes")[F.col("position")]).alias("fingerprint"),
            F.xxhash64("by_words", *run_slices).alias("content"),
            line_numbers[start].alias("first"),
            (line_numbers[end + 1] - 1).alias("last"),
        )
    )


def _find_duplicate_passages(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Find runs, by ``first`` and ``last`` word, covering all later copies of ``window_size`` words.

    A run identical to an earlier one is deleted whole. The rest are compared window by window, but
    only if a different run shares their fingerprint, since identical windows select the same one.
    """
    candidates_df = checkpoint(
        _filter_repeated_fingerprints(_build_fingerprint_runs(keyed_df, window_size))
    )
    variation_df = candidates_df.groupBy("fingerprint").agg(
        (F.min("content") < F.max("content")).alias("varied")
    )
    starts_df = (
        candidates_df.join(
            prepare_lookup(variation_df.filter("varied").drop("varied")),
            "fingerprint",
            "left_semi",
        )
        .groupBy("fingerprint", "content")
        .agg(F.min(F.struct(*KEY, "first", "last")).alias("original"))
        .select("original.*")
        .withColumn("last", F.col("last") - window_size + 1)
    )
    windows_df = _filter_repeated_fingerprints(
        _extract_windows(
            keyed_df, prepare_lookup(_runs_to_bitmasks(starts_df, KEY)), window_size
        )
    )
    windows_df = windows_df.withColumn("last", F.col("first") + window_size - 1)
    return _find_later_duplicates(candidates_df).union(
        _find_later_duplicates(checkpoint(windows_df))
    )


def _filter_repeated_fingerprints(runs_df: DataFrame) -> DataFrame:
    """Keep runs whose fingerprint occurs more than once, shuffling only fingerprints to find them."""
    runs_df = checkpoint(runs_df)
    repeated_df = (
        runs_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return runs_df.join(prepare_lookup(repeated_df), "fingerprint", "left_semi")


def _word_hashes(text: Column) -> Column:
    words = F.split(F.replace(_normalise_spaces(text), F.lit("\n"), F.lit(" ")), " ")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _build_fingerprint_runs(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Build a run per fingerprint, from ``first`` to ``last`` word, over all windows that select it.

    Single words repeat by chance, so the fingerprint hashes the n-gram that starts at the word with
    the minimum hash. A window only considers words whose n-gram it fully contains.
    """
    start, position, hashes = map(F.col, ("start", "position", "hashes"))
    ngram_size = (window_size + 2) // 3
    n_candidates = window_size - ngram_size + 1
    outgoing_hash = F.get(hashes, start - 1)
    incoming_hash = hashes[start + n_candidates - 1]

    def min_hash(n_words: int) -> Column:
        return F.array_min(F.slice(hashes, start + 1, n_words))

    boundary_min = F.least(outgoing_hash, incoming_hash)
    min_may_change = (boundary_min <= min_hash(min(n_candidates, _PREFILTER_WORDS))) & (
        boundary_min <= min_hash(n_candidates)
    )
    offset = (
        F.array_position(
            F.slice(hashes, start + 1, n_candidates), min_hash(n_candidates)
        ).cast("int")
        - 1
    )
    last = F.least(position + window_size, F.size(hashes)) - 1
    return (
        keyed_df.select(
            *KEY, _evaluate_once(_word_hashes(F.col("text"))).alias("hashes")
        )
        .withColumn("start", F.explode(indices(F.size(hashes) - window_size + 1)))
        .filter((start == 0) | min_may_change)
        .withColumn("position", _evaluate_once(start + offset))
        .filter(
            (start == 0)
            | (position == start + n_candidates - 1)
            | (outgoing_hash <= hashes[position])
        )
        .select(
            *KEY,
            F.xxhash64(F.slice(hashes, position + 1, ngram_size)).alias("fingerprint"),
            F.xxhash64(F.slice(hashes, start + 1, last - start + 1)).alias("content"),
            start.alias("first"),
            last.alias("last"),
        )
    )


def _extract_windows(
    keyed_df: DataFrame, start_masks_df: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``content`` hash of the window at each ``first`` word set in the bitmasks."""
    first, block = F.col("first"), F.col("block")
    window_hashes = F.slice("hashes", first + 1, window_size)
    content_hash = F.xxhash64(window_hashes).alias("content")
    return (
        keyed_df.join(
            prepare_lookup(start_masks_df.select(KEY).distinct()), KEY, "left_semi"
        )
        .select(*KEY, _evaluate_once(_word_hashes(F.col("text"))).alias("hashes"))
        .join(start_masks_df, KEY)
        .withColumn("first", F.explode(F.sequence(block, block + 63)))
        .filter(F.bit_get("mask", first - block) == 1)
        .select(*KEY, F.hash(window_hashes).alias("fingerprint"), content_hash, first)
    )


def _find_later_duplicates(runs_df: DataFrame) -> DataFrame:
    dedup_keys = ["fingerprint", "content"]
    corpus_position = F.struct(*KEY, "first")
    originals_df = (
        runs_df.groupBy(dedup_keys)
        .agg(F.min(corpus_position).alias("original"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    duplicates_df = splittable_join(runs_df, originals_df, dedup_keys).filter(
        corpus_position > F.col("original")
    )
    return duplicates_df.select(*KEY, "first", "last")


def _runs_to_bitmasks(runs_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge runs, which overlap heavily, into one bit ``mask`` per ``block`` of 64 positions."""
    first, last = F.col("first"), F.col("last")
    bits_from_first = F.expr("shiftleft(-1L, greatest(first - block, 0))")
    bits_to_last = F.expr("shiftrightunsigned(-1L, greatest(block + 63 - last, 0))")
    return (
        runs_df.withColumn(
            "block", F.explode(F.sequence(first - first % 64, last, F.lit(64)))
        )
        .groupBy(*keys, "block")
        .agg(F.bit_or(bits_from_first.bitwiseAND(bits_to_last)).alias("mask"))
    )


def _build_deletion_masks(runs_df: DataFrame) -> DataFrame:
    """Build per-document bitmasks of the lines and of the words covered by the runs."""
    in_words = F.col("in_words")

    def densify(blocks: Column) -> Column:
        def pad_with_zeros(entry: Column, i: Column) -> Column:
            gap = entry.block - F.coalesce(F.get(blocks, i - 1).block + 64, F.lit(0))
            zeros = F.array_repeat(F.lit(0).cast("bigint"), F.shiftright(gap, 6))
            return F.concat(zeros, F.array(entry.mask))

        return F.flatten(F.transform(blocks, pad_with_zeros))

    def collect_masks(condition: Column) -> Column:
        blocks = F.collect_list(F.when(condition, F.struct("block", "mask")))
        return bind_once(F.sort_array(blocks), densify)

    return (
        _runs_to_bitmasks(runs_df, [*KEY, "in_words"])
        .groupBy(KEY)
        .agg(
            collect_masks(~in_words).alias("gone_lines"),
            collect_masks(in_words).alias("gone_words"),
        )
    )


def _is_bit_set(masks_column: str, index: Column) -> Column:
    return F.bit_get(
        F.get(masks_column, F.shiftright(index, 6)), index.bitwiseAND(63)
    ).eqNullSafe(1)


def _remaining_text(lines: Column) -> Column:
    """Apply a row from ``_build_deletion_masks`` to ``lines`` and return the remaining ``text``."""

    def apply_masks(words_by_line: Column, end_offsets: Column) -> Column:
        def rewrite_line(line: Column, line_number: Column) -> Column:
            line_words = words_by_line[line_number]
            end = end_offsets[line_number]
            retained_words = F.filter(
                line_words,
                lambda _, i: ~_is_bit_set("gone_words", end - F.size(line_words) + i),
            )
            in_deleted_run = _is_bit_set("gone_words", end - 1) & (
                end < F.element_at(end_offsets, -1)
            )
            return (
                F.when(_is_bit_set("gone_lines", line_number), None)
                .when(F.size(line_words) == 0, F.when(~in_deleted_run, line))
                .otherwise(
                    bind_once(
                        F.concat_ws("", retained_words),
                        lambda text: F.when(text != "", text),
                    )
                )
            )

        return F.array_compact(F.transform(lines, rewrite_line))

    def get_retained_lines(words_by_line: Column) -> Column:
        end_offsets = bind_once(
            F.transform(words_by_line, lambda line_words: F.size(line_words)),
            running_sums,
        )
        return bind_once(
            end_offsets, lambda offsets: apply_masks(words_by_line, offsets)
        )

    def build_result(retained_lines: Column) -> Column:
        return _named_struct(
            text=F.concat_ws("\n", retained_lines),
            n_deleted_lines=F.size(lines) - F.size(retained_lines),
        )

    words_by_line = F.transform(
        lines, lambda line: F.regexp_extract_all(line, F.lit(_SPACED_WORD_PATTERN), 0)
    )
    return bind_once(bind_once(words_by_line, get_retained_lines), build_result)


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that predicate pushdown cannot duplicate it."""
    return F.explode(F.array(value))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
