"""Benchmark decontamination: detect benchmark items in training documents.

An item is much smaller than a document, so their Jaccard similarity is tiny even if the document
quotes it in full. Matching therefore uses containment: the fraction of the item's shingles found in
the document. This is estimated by the fraction of the item's MinHash sketch found in the document.

Items are bucketed by size, in powers of two. Each bucket's sketch length is one more than the
number of shingles that a match of its largest item may lack, so a matching document always hits the
sketch and there are no false negatives. Candidates are then verified against the exact shingle text.

An item shorter than one shingle is matched in full against document n-grams of the same length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.llm.frames import (
    KEY,
    with_document_key,
    prepare_lookup,
    exclude_documents,
)
from routecast.operators.joins import splittable_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Thai, Lao, Myanmar, Khmer, kana and Han have no spaces, so each character counts as a word.
_UNSPACED_SCRIPT_CHARS = r"฀-໿က-႟ក-៿々-〇぀-ヿㇰ-ㇿ" r"㐀-鿿豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"

# Case, whitespace and punctuation often change when an item is quoted, so they are ignored. Listing
# a-z first is a fast path that lets most characters skip the slower Unicode class check.
_ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"[a-z[{_ALPHANUMERIC_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]]+|[{_ALPHANUMERIC_CHARS}]\p{{M}}*"


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Report, per document, the benchmark items with at least ``min_percent`` shingle containment.

    ``items_df`` has ``item_id`` and ``text``. Returns ``doc_id``, ``contaminated``, the highest
    ``containment`` among the document's matches (0 if none) and ``matches``: an array of ``item_id``,
    ``n_shared`` and ``n_shingles``.

    An item of fewer than ``width`` words is a single shingle, and matches any document that contains
    those words consecutively. In scripts without spaces, each character is a word. Null texts and
    texts without words match nothing. Duplicate items count once, and null ids are preserved.
    The output has one row per row of ``docs_df``, and other columns are ignored. If ``items_df`` is
    empty, no document is contaminated.
    """
    match_struct = F.struct("item_id", "n_shared", "n_shingles")
    doc_matches_df = (
        _find_contained_items(docs_df, items_df, min_percent, width)
        .groupBy(KEY)
        .agg(
            F.max(F.col("n_shared") / F.col("n_shingles")).alias("containment"),
            F.sort_array(F.collect_list(match_struct)).alias("matches"),
        )
    )
    doc_keys_df = with_document_key(docs_df).select(*KEY, "row.doc_id")
    return splittable_join(doc_keys_df, doc_matches_df, KEY, "left").select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, preserving all columns."""
    return exclude_documents(
        docs_df, _find_contained_items(docs_df, items_df, min_percent, width)
    )


def _find_contained_items(
    docs_df: DataFrame, items_df: DataFrame, min_percent: int, width: int
) -> DataFrame:
    """Return one row per pair of a document and an item it contains."""
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    hashed_items_df = items_df.select(
        "item_id", "text", F.sha2("text", 256).alias("content")
    ).distinct()
    shingle_sets_df = _build_item_shingle_sets(
        hashed_items_df.select("content", "text").distinct(), min_percent, width
    )
    texts_df = with_document_key(docs_df).select(*KEY, "text")
    widths = _collect_shingle_widths(shingle_sets_df) or [width]
    candidates_df = checkpoint(
        _find_candidates(
            texts_df, _build_sketches(shingle_sets_df, min_percent), widths
        )
    )

    candidate_texts_df = texts_df.join(
        prepare_lookup(candidates_df.select(KEY).distinct()), KEY, "left_semi"
    )
    doc_shingles_df = _explode_shingles(candidate_texts_df, widths, _join_words)
    item_shingles_df = splittable_join(candidates_df, shingle_sets_df, ["item"]).select(
        *KEY,
        "content",
        "n_shingles",
        "n_needed",
        F.explode("shingles").alias("shingle"),
    )
    verified_df = (
        item_shingles_df.withColumn("shingle", F.col("shingle.phrase"))
        .join(doc_shingles_df.distinct().hint("merge"), [*KEY, "shingle"])
        .groupBy(*KEY, "content", "n_shingles", "n_needed")
        .agg(F.count("*").alias("n_shared"))
        .filter("n_shared >= n_needed")
    )
    return splittable_join(verified_df, hashed_items_df.drop("text"), ["content"])


def _build_item_shingle_sets(
    texts_df: DataFrame, min_percent: int, width: int
) -> DataFrame:
    """Return each distinct item text's sorted ``shingles`` and the number that must match.

    Shingles are sorted by frequency, then hash, so those shared by several items come last. Otherwise
    boilerplate in a benchmark's questions would pair every document that uses it with all of them.
    """

    def encode_shingle(*words: Column) -> Column:
        return F.struct(
            F.xxhash64(*words).alias("hash"), _join_words(*words).alias("phrase")
        )

    shingles_df = _explode_shingles(texts_df, [width], encode_shingle).select(
        "content", "shingle.*"
    )
    return checkpoint(
        splittable_join(shingles_df, shingles_df.groupBy("hash").count(), ["hash"])
        .groupBy("content")
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "hash", "phrase"))).alias(
                "shingles"
            )
        )
        .withColumn("n_shingles", F.size("shingles").cast("bigint"))
        .withColumn("n_needed", F.expr(f"(n_shingles * {min_percent} + 99) div 100"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _collect_shingle_widths(shingle_sets_df: DataFrame) -> list[int]:
    """Collect the distinct widths, in words, of the items' shingles."""
    n_words = F.size(F.split(F.col("shingles")[0].phrase, " "))
    return sorted(
        width for (width,) in shingle_sets_df.select(n_words).distinct().collect()
    )


def _build_sketches(shingle_sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Build each item's sketch from its first shingle hashes, with the length set by its size bucket."""
    bucket_limit = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    sketch_length = F.least(
        F.floor(bucket_limit * (100 - min_percent) / 100) + 1, F.col("n_shingles")
    )
    max_missing = F.col("n_shingles") - F.col("n_needed")
    sketch_hash = F.explode(
        F.slice("shingles.hash", 1, sketch_length.cast("int"))
    ).alias("shingle")
    return prepare_lookup(
        shingle_sets_df.select(
            "item", (sketch_length - max_missing).alias("min_hits"), sketch_hash
        )
    )


def _find_candidates(
    texts_df: DataFrame, sketches_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find document-item pairs with enough sketch hits, pruning hashes too high to be in any sketch."""
    (max_hash,) = sketches_df.agg(F.max("shingle")).first()
    doc_hashes_df = _explode_shingles(texts_df, widths, F.xxhash64).filter(
        F.col("shingle") <= F.lit(max_hash)
    )
    hits_by_pair = doc_hashes_df.join(sketches_df, "shingle").groupBy(
        *KEY, "item", "min_hits"
    )
    candidates_df = hits_by_pair.agg(F.count_distinct("shingle").alias("hits")).filter(
        "hits >= min_hits"
    )
    return candidates_df.select(*KEY, "item")


def _explode_shingles(
    df: DataFrame, widths: Sequence[int], encode: Callable[..., Column]
) -> DataFrame:
    """Explode ``text`` into one row per ``shingle`` of each width, applying ``encode`` to its words.

    Exploding the positions, instead of mapping over them, keeps the work in whole-stage codegen.
    """
    other_cols = df.drop("text").columns
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    n_words = F.size("words")
    last_start = F.greatest(n_words - min(widths), F.lit(0))
    starts = F.when(n_words > 0, F.sequence(F.lit(0), last_start))
    window_words = [
        F.get("words", F.col("start") + offset) for offset in range(max(widths))
    ]
    shingles = [encode(*window_words[:width]) for width in widths]
    shingle = F.explode(F.array(*shingles)) if len(shingles) > 1 else shingles[0]
    return (
        df.select(*other_cols, words.alias("words"))
        .select(*other_cols, "words", F.explode(starts).alias("start"))
        .select(*other_cols, shingle.alias("shingle"))
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)
