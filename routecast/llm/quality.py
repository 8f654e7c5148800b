"""Document quality filters, applied as a cascade ordered by rejection rate per unit cost."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.llm.expressions import WORD_PATTERN, bind_once, indices, text_or_empty

# Takes a text column and its ``text_measures`` struct; evaluates to true to reject the document.
Rule = Callable[[Column, Column], Column]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 2_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _max_match_ratio_rule(pattern: str, max_ratio: float, measure: str) -> Rule:
    """Build a rule that rejects texts whose match count exceeds ``max_ratio`` times ``measure``."""
    return (
        lambda text, measures: F.regexp_count(text, F.lit(pattern))
        > max_ratio * measures[measure]
    )


# These rules apply to any language with space-delimited words.
RULES: Mapping[str, Rule] = {
    "symbols": lambda _, m: m.n_symbols > 0.25 * m.n_words,
    "word_length": lambda _, m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "duplicate_lines": lambda _, m: m.n_dup_lines > 0.5 * m.n_lines,
    "shouting": _max_match_ratio_rule(r"\p{Lu}{2,}", 0.5, "n_words"),
    "numbers": _max_match_ratio_rule(r"[0-9][0-9.,:/-]*", 0.5, "n_words"),
    "bullets": _max_match_ratio_rule(r"(?m)^[ \t]*+[-*•·▪] ", 0.9, "n_lines"),
    "teasers": _max_match_ratio_rule(r"(?m)(?:\.\.\.|…)[ \t]*+$", 0.5, "n_lines"),
    "garbled": _max_match_ratio_rule(r"[\x00-\x08\uFFFD]", 0.01, "word_chars"),
    "placeholder": lambda text, _: text.contains("orem ipsum dolor"),
}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean runtime per text and its rejection rate on texts that pass earlier rules."""

    name: str
    nanoseconds: float
    rejected_share: float


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Compute quality measures and a keep/reject decision for each document, without a shuffle.

    Returns ``doc_id``, the ``MEASURES``, ``base_failed`` (too short or too repetitive), ``kept``
    and ``rejected_by``. Rules run in ``plan_cascade`` order and short-circuit on the first
    rejection. The order affects only performance and ``rejected_by``, never ``kept``.

    Null or empty text has no words and fails the base checks. A rule that evaluates to null does
    not reject. Every row is evaluated, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output.
    """
    text, measures = F.col("text"), F.col("measures")
    rejection_reason = F.when(_fails_base_checks(measures), "base")
    for estimate in plan_cascade(docs, rules, sample_rows):
        rejection_reason = rejection_reason.when(
            rules[estimate.name](text, measures), estimate.name
        )
    evaluated_df = _with_measures(docs).select(
        "doc_id",
        *(measures[name].alias(name) for name in MEASURES),
        _fails_base_checks(measures).alias("base_failed"),
        rejection_reason.alias("rejected_by"),
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Order rules by rejections per unit cost, profiled on about ``sample_rows`` documents.

    Each step greedily selects the best rule on the documents not yet rejected, so overlapping
    rejections count only once. Rules that reject nothing are ordered by ascending cost.
    """
    rule_names = list(rules)
    sample_df = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    outcomes = (
        _profile_rules(sample_df, list(rules.values())).collect() if rules else []
    )
    n_sampled = max(sum(outcome.n for outcome in outcomes), 1)
    costs = {
        idx: max(sum(outcome.nanoseconds[idx] for outcome in outcomes) / n_sampled, 1.0)
        for idx in range(len(rule_names))
    }
    cascade = []
    while costs:
        n_rejected = {
            idx: sum(o.n for o in outcomes if o.rejects[idx]) for idx in costs
        }
        best = min(costs, key=lambda idx: (-n_rejected[idx] / costs[idx], costs[idx]))
        n_remaining = max(sum(outcome.n for outcome in outcomes), 1)
        cascade.append(
            RuleEstimate(
                rule_names[best], costs.pop(best), n_rejected[best] / n_remaining
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return cascade


def text_measures(text: Column) -> Column:
    """Return a struct of the ``MEASURES`` plus ``n_lines``, the number of lines containing a word.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by a repeated word trigram.
    """

    def build_measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_measures(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Trigrams are first sorted as packed integers, with a hash in the upper 32 bits and the position
    in the lower 32. Only the few with a duplicate hash are then sorted and compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(3)]

    def pack_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = F.pmod(packed, F.lit(2**32)).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("at")
        )

    packed_trigrams = F.transform(indices(F.size(words) - 2), pack_trigram)
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.phrase
    )
    positions = F.flatten(
        F.transform(repeated, lambda trigram: F.sequence(trigram.at, trigram.at + 2))
    )
    return F.size(F.array_distinct(positions))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once; it must be their primary sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        pair_starts = F.filter(
            indices(F.size(sorted_values) - 1),
            lambda i: key(sorted_values[i]) == key(sorted_values[i + 1]),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(duplicate_indices, lambda i: sorted_values[i])

    return bind_once(F.sort_array(values), keep_duplicates)


def _with_measures(docs: DataFrame) -> DataFrame:
    """Add ``measures`` via a generator so that filter pushdown cannot duplicate the expression."""
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return texts_df.withColumn(
        "measures", F.explode(F.array(text_measures(F.col("text"))))
    )


def _fails_base_checks(measures: Column) -> Column:
    too_repetitive = (
        100 * measures.n_repeat_words > MAX_REPEAT_PERCENT * measures.n_words
    )
    return (measures.n_words < MIN_WORDS) | too_repetitive


def _profile_rules(sample_df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the row count and total runtime per rule for each combination of rule results."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def time_rule(rule: Rule) -> Column:
        rejects = F.coalesce(rule(F.col("text"), F.col("measures")), F.lit(False))
        return F.struct(
            nano_time().alias("began"),
            rejects.alias("rejects"),
            nano_time().alias("ended"),
        )

    runs = F.col("runs")
    durations = (F.sum(runs[idx].ended - runs[idx].began) for idx in range(len(rules)))
    return (
        _with_measures(sample_df)
        .filter(~_fails_base_checks(F.col("measures")))
        .select(F.array(*map(time_rule, rules)).alias("runs"))
        .groupBy(runs.rejects.alias("rejects"))
        .agg(F.count("*").alias("n"), F.array(*durations).alias("nanoseconds"))
    )
