"""Detect benchmark passages in training text with spaced seeds, using only DataFrame functions.

A *seed* is the hash of the words selected by a fixed mask, so it is unaffected by changes to words
that the mask skips. Document seeds are joined to benchmark seeds, and each candidate match is
verified by comparing the surrounding words in both texts.

Document seeds are prefiltered with a fixed-size Bloom filter of the benchmark seeds. Only those
that pass are shuffled, so the plan is independent of benchmark size and no raw text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_repeat,
    col,
    concat,
    explode,
    get,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from terrace.errors import TerraceError
from terrace.llm.frames import (
    broadcast_if_small,
    identity,
    let,
    pack_rows,
    apply_bloom_filter,
    text_or_empty,
)

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased runs of letters and digits. Positions outside either text are mismatches.
    A benchmark item too short to meet this threshold must match in full. An item shorter than every
    mask never matches, because a match would be indistinguishable from chance.

    In ``masks``, 1 selects a word and 0 skips it. For every placement of the substitutions, some mask
    must fit in the window without selecting any of them. Otherwise the masks are rejected, since
    the seeds could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self) -> None:
        mask_placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions)
                for placement in mask_placements
            ):
                raise TerraceError(
                    f"no mask fits a window with substitutions at {mismatch_positions}"
                )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed within a window, in words."""
        return self.window - min(map(len, self.masks))


def _mask_positions(mask: str) -> list[int]:
    return [position for position, flag in enumerate(mask) if flag == "1"]


DEFAULT_RULE = OverlapRule()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Flag each row of ``docs`` that overlaps any ``text`` in ``benchmark``.

    Returns ``doc_id`` and ``contaminated``. Contaminated documents also get the minimum matching
    ``item_id``, the maximum ``equal_words`` in one window, and ``first_word``, the zero-based position
    of the first seed match. Null and empty texts never match, and texts are searched in full regardless
    of length. Rows with null or duplicate ids are each evaluated on their own text. Items with a null
    ``item_id`` still count, and duplicate items have no effect.
    """
    matches = _match_seeds(docs, _deduplicate_passages(benchmark, rule), rule)
    overlaps = matches.groupBy("identity").agg(
        F.min("item_id").alias("item_id"), *_overlap_aggregates()
    )
    joined_df = docs.select(identity()).join(overlaps, "identity", "left")
    is_contaminated = col("equal_words").isNotNull().alias("contaminated")
    return joined_df.select(
        "identity.doc_id", is_contaminated, "item_id", "equal_words", "first_word"
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each overlapping ``doc_id`` and ``item_id`` pair with its ``equal_words`` and ``first_word``."""
    matches = _match_seeds(docs, _build_passages(benchmark, rule).distinct(), rule)
    overlaps = matches.groupBy("identity", "item_id").agg(*_overlap_aggregates())
    return overlaps.select("identity.doc_id", "item_id", "equal_words", "first_word")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, leaving the rest unchanged."""
    contaminated_keys = (
        _match_seeds(docs, _deduplicate_passages(benchmark, rule), rule)
        .select("identity")
        .distinct()
    )
    return (
        pack_rows(docs)
        .join(broadcast_if_small(contaminated_keys), "identity", "left_anti")
        .select("row.*")
    )


def _overlap_aggregates() -> list[Column]:
    return [
        F.max("equal_words").alias("equal_words"),
        F.min("place").alias("first_word"),
    ]


def _generate_seeds(df: DataFrame, key: Column, rule: OverlapRule) -> DataFrame:
    """Generate one row per word and mask, with the ``key``, ``place``, ``seed`` and all hashed ``words``.

    ``words`` is left-padded with ``rule.reach`` nulls, so a seed's context is the slice starting at
    ``place``. Generated code passes the array by reference; it must be dropped before any shuffle.
    """
    words = array_remove(split(lower(text_or_empty()), _NON_WORD_PATTERN), "")
    padding = array_repeat(lit(None).cast("long"), rule.reach)
    hashed_df = df.select(
        key.alias("key"),
        concat(padding, transform(words, lambda w: xxhash64(w))).alias("words"),
    )
    # For an inner explode, Spark would add a filter that splits every text a second time.
    exploded_df = hashed_df.select(
        "key", "words", posexplode_outer("words").alias("place", "word")
    )

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            get("words", col("place") + (rule.reach + offset))
            for offset in _mask_positions(mask)
        )
        return when(
            col("place") + (rule.reach + len(mask)) <= size("words"),
            xxhash64(lit(mask_index), *selected_words),
        )

    seeds = array(
        *(compute_seed(mask_index, mask) for mask_index, mask in enumerate(rule.masks))
    )
    return exploded_df.select(
        "key", "words", "place", explode(seeds).alias("seed")
    ).filter(isnotnull("seed"))


def _seed_context(rule: OverlapRule) -> Column:
    """Return the slice of words spanning every window that could contain the seed.

    One slice, rather than a lookup for each word, keeps the generated loop short enough for the JIT.
    """
    return F.slice("words", col("place") + 1, rule.reach + rule.window)


def _build_passages(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each benchmark seed with its item id, context and required number of matching words."""
    min_matches = least(
        size("words") - rule.reach, lit(rule.window - rule.substitutions)
    )
    return _generate_seeds(benchmark, col("item_id"), rule).select(
        "seed",
        _seed_context(rule).alias("item_context"),
        min_matches.alias("needed"),
        col("key").alias("item_id"),
    )


def _deduplicate_passages(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Deduplicate passages shared across items, such as instructions, so each is verified only once."""
    passages = _build_passages(benchmark, rule)
    return passages.groupBy("seed", "item_context", "needed").agg(
        F.min("item_id").alias("item_id")
    )


def _match_seeds(docs: DataFrame, passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Join the seeds of ``docs`` to ``passages`` and keep the matches that satisfy the overlap rule."""
    filtered_seeds = apply_bloom_filter(
        _generate_seeds(docs, identity(), rule), passages, "seed"
    )
    candidates = filtered_seeds.select(
        col("key").alias("identity"),
        "place",
        "seed",
        _seed_context(rule).alias("context"),
    )

    def count_best_window_matches(match_flags: Column) -> Column:
        windows = (
            F.slice(match_flags, start + 1, rule.window)
            for start in range(rule.reach + 1)
        )
        return array_max(
            array(*(size(array_remove(window, False)) for window in windows))
        )

    match_flags = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: (doc_word == item_word).eqNullSafe(True),
    )
    scored_df = candidates.join(passages, "seed").withColumn(
        "equal_words", let(match_flags, count_best_window_matches)
    )
    return scored_df.filter(col("equal_words") >= col("needed"))
