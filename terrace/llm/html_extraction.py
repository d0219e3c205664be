"""Extract the main text of web pages by removing boilerplate shared across each host's pages.

Pages are parsed before the shuffle into streams of tags and words. A suffix array over a host's
concatenated streams gives each word its *support*: the maximum number of pages sharing a long
substring that covers it. Blocks covered by high-support substrings are dropped as the host's
template. Unique text is kept, and also identifies the article element when the markup doesn't.

Repetition alone fails in two cases, so markup is also used. Reader comments and one-off ads are
unique but are not main text, so elements marked up as such are dropped. Syndicated articles are
repeated but are main text, so inside an article only text on nearly all pages counts as template.

Large hosts are partitioned into parts of bounded page count and size, each with its own suffix
array. A substring found in a given fraction of a host's pages must reach that fraction in at least
one part (Savasere et al., 1995). Each part therefore generates candidate substrings, which are then
counted across all parts. Support is thus host-wide, and results don't depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from terrace.llm.frames import (
    checkpoint,
    apply_bloom_filter,
    text_or_empty,
    with_part_counts,
)
from terrace.llm.kernels.arrays import (
    run_start_mask,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
)
from terrace.llm.kernels.markup import ARTICLE, FURNITURE, HEADER, ParsedPage, Region
from terrace.llm.kernels.suffix_array import add_sentinels, build_suffix_array
from terrace.llm.kernels.words import WordSpans
from terrace.llm.tasks import Columns, map_cogroups, map_groups, map_rows
from terrace.operators.joins import lookup

PART_BYTES = 8 << 20
PART_PAGES = 512

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_REGIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.int8(),
            "has_headline": pa.bool_(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)
_PARSED_SCHEMA = """page_id long, url string, host long, part long, digest long, lines binary, n_linked array<int>,
    regions array<struct<kind: byte, has_headline: boolean, start: int, end: int>>"""
_SUBSTRING_SCHEMA = "part long, host_pages long, substring long, n_holders long"
_TEXT_SCHEMA = "page_id long, url string, text string"
_EPSILON = 1e-9


@dataclass(frozen=True)
class TemplateRule:
    """Marks a block as template if shared substrings of at least ``min_tokens`` span ``coverage`` of its words.

    When no article is found, a substring must occur in at least ``share`` of the host's distinct pages,
    with a minimum of two. Inside an article, the thresholds are ``article_share`` and ``article_pages``.
    Text below both share thresholds is treated as unique to each page.
    """

    min_tokens: int = 8
    coverage: float = 0.7
    share: float = 0.01
    article_share: float = 0.8
    article_pages: int = 5

    @property
    def least_share(self) -> float:
        """The minimum support threshold, as a fraction of a host's pages."""
        return min(self.share, self.article_share)


DEFAULT_RULE = TemplateRule()


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = DEFAULT_RULE, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within blocks is collapsed, and blocks are joined with
    newlines. Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis.
    Pages without a URL are grouped as one host. Duplicate pages count once for template detection, but
    each gets an output row. Other columns are ignored, and empty input produces empty output.
    """
    host = xxhash64(lower(regexp_extract("url", _HOST_PATTERN, 1))).alias("host")
    normalized_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html"),
        host,
    )
    page_weight = greatest(octet_length("html"), lit(part_bytes // PART_PAGES))
    host_sizes = normalized_df.groupBy("host").agg(F.sum(page_weight).alias("n_bytes"))
    part = xxhash64("host", pmod(xxhash64("page_id", "url", "html"), col("n_parts")))
    assigned_df = with_part_counts(normalized_df, host_sizes, "host", part_bytes)
    assigned_df = assigned_df.withColumns({"part": part, "digest": xxhash64("html")})
    small_host_pages = map_rows(
        assigned_df.filter("n_parts = 1"), _parse_pages, _PARSED_SCHEMA, by="html"
    )
    small_host_texts = map_groups(
        small_host_pages, partial(_extract_hosts, rule), _TEXT_SCHEMA, key="part"
    )
    return small_host_texts.unionByName(
        _extract_large_hosts(assigned_df.filter("n_parts > 1"), rule)
    )


def compute_page_support(
    tokens: np.ndarray, offsets: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each token, return the maximum number of pages sharing a ``length``-token substring that covers it.

    Substrings of this length also cover any longer repeat.
    """
    return _max_covering_value(
        _count_pages_per_substring(tokens, offsets, page_ids, length)[1], length
    )


def _count_pages_per_substring(
    tokens: np.ndarray, offsets: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank and page count of the ``length``-token substring starting at each token.

    Suffixes with a common prefix are adjacent in the suffix array; distinct ``page_ids`` are counted per prefix.
    """
    text = add_sentinels(tokens, offsets)
    suffix_array, ranks = build_suffix_array(text, depth=length)
    pages = np.repeat(page_ids, np.diff(offsets) + 1)
    rank_page_keys = np.sort(ranks[suffix_array] << 32 | pages[suffix_array])
    ranks = ranks[text >= 0]
    return (
        ranks,
        np.bincount(rank_page_keys[run_start_mask(rank_page_keys)] >> 32)[ranks],
    )


def _max_covering_value(substring_values: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum value among the ``length``-token substrings that cover it."""
    max_values = substring_values.copy()
    for offset in range(1, length):
        np.maximum(
            max_values[offset:], substring_values[:-offset], out=max_values[offset:]
        )
    return max_values


def _extract_large_hosts(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Find candidate substrings, count them and remove shared ones, in three passes over one page shuffle."""
    # Duplicates of a page may not fit in one part, so count it only in the first part that contains it.
    distinct_pages = checkpoint(
        pages.groupBy("host", "digest").agg(F.min("part").alias("part"))
    )
    pages_to_count = lookup(
        distinct_pages,
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages")),
        ["host"],
    )
    parsed_df = map_rows(pages, _parse_pages, _PARSED_SCHEMA, by="html").repartition(
        "part"
    )

    def find_frequent_substrings(share: float) -> DataFrame:
        return map_cogroups(
            parsed_df,
            pages_to_count,
            partial(_count_substrings, rule.min_tokens, share),
            _SUBSTRING_SCHEMA,
            "part",
        )

    candidates = apply_bloom_filter(
        find_frequent_substrings(0),
        find_frequent_substrings(rule.least_share),
        "substring",
    )
    # Shuffling by the whole row prevents column pruning, so both readers reuse the exchange and parts are counted once.
    part_counts = (
        candidates.select(struct("*").alias("held"))
        .repartition("held")
        .select("held.*")
    )
    total_counts = part_counts.groupBy("substring", "host_pages").agg(
        F.sum("n_holders").alias("support")
    )
    shared = total_counts.filter(
        col("support") >= greatest(col("host_pages") * rule.least_share, lit(2))
    )
    support_df = lookup(
        part_counts.select("part", "substring"), shared, ["substring"], "inner"
    )
    return map_cogroups(
        parsed_df, support_df, partial(_extract_part, rule), _TEXT_SCHEMA, "part"
    )


def _parse_pages(batch: pa.RecordBatch) -> Columns:
    """Parse pages into one line of tags and one line of text per block, compressed for the shuffle."""
    pages = [ParsedPage(html) for html in batch["html"].to_pylist()]
    compress = zstandard.ZstdCompressor().compress
    lines = (
        "".join(f"{block.tags}\n{block.text}\n" for block in page.blocks)
        for page in pages
    )
    return {
        "lines": pa.array([compress(text.encode()) for text in lines], pa.binary()),
        "n_linked": pa.array(
            [[block.n_linked for block in page.blocks] for page in pages],
            pa.list_(pa.int32()),
        ),
        "regions": pa.array([page.regions for page in pages], _REGIONS_TYPE),
    }


class _TokenStreams:
    """The concatenated tokens of a batch of parsed pages, with per-page block and token offsets."""

    def __init__(self, pages: pa.RecordBatch):
        decompress = zstandard.ZstdDecompressor().decompress
        lines = b"".join(map(decompress, pages["lines"].to_pylist())).splitlines()
        self.pages = pages
        self.texts = pa.array(lines[1::2], pa.string())
        self.tokens = WordSpans(pa.array(lines, pa.large_binary()))
        self.n_linked, self.block_offsets = flatten_lists(pages["n_linked"])
        self.token_offsets = self.tokens.offsets[2 * self.block_offsets]

    def starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-token substring that fits within a page."""
        return concat_ranges(
            self.token_offsets[:-1],
            np.maximum(np.diff(self.token_offsets) - length + 1, 0),
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute 64-bit hashes of a single host's substrings, consistent across all of its parts."""
        token_hashes = self.tokens.hashes()
        hashes = np.full(len(starts), self.pages["host"][0].as_py()).view(np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + token_hashes[offset:][starts])
        return hashes.view(np.int64)


def _count_substrings(
    length: int, share: float, part: pa.RecordBatch, counted: pa.RecordBatch
) -> Columns | None:
    """Return the substrings found in at least ``share`` of a part's ``counted`` pages, with their page counts."""
    if not counted.num_rows:
        return None
    streams = _TokenStreams(part.take(pc.index_in(counted["digest"], part["digest"])))
    ranks, page_counts = _count_pages_per_substring(
        streams.tokens.numbers(),
        streams.token_offsets,
        np.arange(counted.num_rows),
        length,
    )
    starts = streams.starts(length)
    starts = starts[page_counts[starts] >= share * counted.num_rows - _EPSILON]
    start_by_rank = np.full(len(ranks) + counted.num_rows + 1, -1)
    start_by_rank[ranks[starts]] = starts
    starts = starts[start_by_rank[ranks[starts]] == starts]
    constant_cols = {
        name: pa.repeat(counted[name][0], len(starts))
        for name in ("part", "host_pages")
    }
    return {
        **constant_cols,
        "substring": streams.hashes(starts, length),
        "n_holders": page_counts[starts],
    }


def _extract_part(
    rule: TemplateRule, part: pa.RecordBatch, shared: pa.RecordBatch
) -> Columns:
    """Extract main text for one part of a host, given the support counts of its ``shared`` substrings."""
    streams = _TokenStreams(part)
    starts = streams.starts(rule.min_tokens)
    substring_support = np.ones(len(streams.tokens), np.int64)
    match_indices = pc.index_in(
        streams.hashes(starts, rule.min_tokens), shared["substring"]
    )
    substring_support[starts] = (
        shared["support"].take(match_indices).fill_null(1).to_numpy()
    )
    host_pages = np.full(part.num_rows, shared["host_pages"].to_numpy().max(initial=0))
    return _extract_page_texts(
        rule,
        streams,
        _max_covering_value(substring_support, rule.min_tokens),
        host_pages,
    )


def _extract_hosts(rule: TemplateRule, batch: pa.RecordBatch) -> Columns:
    """Extract main text for a batch of complete hosts."""
    streams = _TokenStreams(batch)
    host_ids = np.cumsum(run_start_mask(batch["part"].to_numpy())) - 1
    distinct_pages, page_ids = np.unique(
        np.stack([host_ids, batch["digest"].to_numpy()]), axis=1, return_inverse=True
    )
    # Namespace token ids by host so that substrings never match across hosts.
    tokens = (
        host_ids[offsets_to_run_ids(streams.token_offsets)] << 32
        | streams.tokens.numbers()
    )
    support = compute_page_support(
        tokens, streams.token_offsets, page_ids.ravel(), rule.min_tokens
    )
    return _extract_page_texts(
        rule, streams, support, np.bincount(distinct_pages[0])[host_ids]
    )


def _extract_page_texts(
    rule: TemplateRule,
    streams: _TokenStreams,
    support: np.ndarray,
    host_pages: np.ndarray,
) -> Columns:
    """Extract each page's main text using per-token ``support`` and the distinct page count of its host."""
    pages = streams.pages
    page_offsets = streams.block_offsets
    n_words = np.diff(streams.tokens.offsets)[1::2]
    support, word_offsets = support[
        concat_ranges(streams.tokens.offsets[1::2], n_words)
    ], lengths_to_offsets(n_words)

    def has_min_support(share: float, min_pages: int = 2) -> np.ndarray:
        min_support = np.maximum(share * host_pages, max(min_pages, 2))
        return support >= np.repeat(min_support, np.diff(word_offsets[page_offsets]))

    def is_shared_block(share: float, min_pages: int = 2) -> np.ndarray:
        return (
            run_sums(has_min_support(share, min_pages), word_offsets)
            >= rule.coverage * n_words
        )

    n_chars = pc.utf8_length(streams.texts).to_numpy()
    n_linked = streams.n_linked.to_numpy()
    word_weights = np.where(has_min_support(rule.least_share), 1 / support, 1)
    block_weights = (
        (n_chars - n_linked)
        * np.add.reduceat(word_weights, word_offsets[:-1])
        / n_words
    )
    keep_mask = ~is_shared_block(rule.share) & (2 * n_linked <= n_chars)
    in_article = np.zeros(len(n_chars), bool)
    for start, end, regions in zip(
        page_offsets, page_offsets[1:], pages["regions"].to_pylist()
    ):
        is_content, has_article = _select_content_blocks(
            [Region(**region) for region in regions], block_weights[start:end]
        )
        in_article[start:end] = is_content & has_article
        keep_mask[start:end] = is_content & (has_article | keep_mask[start:end])

    # An article made up mostly of shared text is a duplicate rather than template, so keep it in full.
    is_template = in_article & is_shared_block(rule.article_share, rule.article_pages)
    is_mostly_content = 2 * run_sums(n_chars * is_template, page_offsets) < run_sums(
        n_chars * in_article, page_offsets
    )
    keep_mask &= ~(is_template & is_mostly_content[offsets_to_run_ids(page_offsets)])
    texts = to_list_array(
        streams.texts.filter(keep_mask), lengths_to_offsets(keep_mask)[page_offsets]
    )
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": pc.binary_join(texts, "\n"),
    }


def _select_content_blocks(
    regions: Sequence[Region], block_weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return a mask of a page's candidate main-text blocks, and whether an article was found.

    ``block_weights`` holds each block's non-link character count, weighted by inverse support.
    """
    is_content = np.ones(len(block_weights), bool)

    def has_majority_weight(region: Region) -> bool:
        return (
            2 * prefix_sums[region.end] - 2 * prefix_sums[region.start]
            > prefix_sums[-1]
        )

    prefix_sums = np.concatenate([[0], np.cumsum(block_weights)])
    for region in regions:
        # A form or a layout element may wrap the whole article.
        if region.kind == FURNITURE and not (
            region.has_headline and has_majority_weight(region)
        ):
            is_content[region.start : region.end] = False

    prefix_sums = np.concatenate([[0], np.cumsum(block_weights * is_content)])
    articles = [
        region
        for region in regions
        if region.kind == ARTICLE and is_content[region.start : region.end].any()
    ]
    if not articles:
        candidates = [
            region
            for region in regions
            if region.end - region.start < len(is_content)
            and has_majority_weight(region)
        ]
        articles = sorted(candidates, key=lambda region: not region.has_headline)[:1]

    region_mask = np.full(len(is_content), not articles)
    for region in articles or (region for region in regions if region.kind == HEADER):
        region_mask[region.start : region.end] = bool(articles)
    return is_content & region_mask, bool(articles)
