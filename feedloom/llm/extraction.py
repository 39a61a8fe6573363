"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Labelled pages are used to estimate the probability ``p`` that each token
class occurs in the content region. Words score ``p`` (positive) and tags score ``log p``
(negative), so tags that are common inside articles cost little and others are heavily penalized.
A linear scan finds the best contiguous region. Extraction runs in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import text_slices
from feedloom.llm.columns import valid_text_col, with_evaluated
from feedloom.llm.html_tokens import (
    ARTICLE,
    BLOCK_ELEMENTS,
    MAIN,
    NAMED_CONTENT,
    LandmarkCandidate,
    Page,
    Token,
    tokenize,
    mark_suspects_as_boilerplate,
)
from feedloom.llm.sampling import sample_by_key

# Token zones: boilerplate (FURNITURE), outside the page's landmark, or inside its article. With no
# article, CORE is the element with the most prose plus any with the same path; the rest is RIM.
FURNITURE = "furniture"
OUTSIDE = "outside"
INSIDE = "inside"
CORE = "core"
RIM = "rim"
WORD, LINK_WORD, TAG = "word", "link word", "tag"

# Zones for landmarks on or inside suspected boilerplate, indexed by how many content signals they
# have (an article landmark, a content keyword). Each zone scales the word prior by its factor.
SUSPECT_ZONES = ("unlikely", "doubtful", "likely")
SUSPECT_ZONE_PRIORS = dict(zip(SUSPECT_ZONES, (0.02, 0.15, 0.9)))

# Elements that make up prose. All inline elements except links are grouped as "inline".
PROSE_ELEMENTS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())

# A landmark is trusted only above this fraction of a page's non-link, non-boilerplate words.
LANDMARK_SHARE = 0.2

# The prior acts as one pseudo-count and keeps this minimum weight regardless of sample size.
PRIOR_SHARE = 0.02

# (zone, token kind, the tag itself or the enclosing block element)
TokenClass = tuple[str, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """In-content and total counts of labelled tokens for each token class."""

    counts: dict[TokenClass, tuple[int, int]] = field(default_factory=dict)

    def score(self, token_class: TokenClass) -> float:
        content_count, total_count = self.counts.get(token_class, (0, 0))
        prior = _prior(*token_class)
        prob = (1 - PRIOR_SHARE) * (content_count + prior) / (
            total_count + 1
        ) + PRIOR_SHARE * prior
        return math.log(prob) if token_class[1] == TAG else prob


def fit_token_weights(
    pages: DataFrame,
    main_text_column: str | None = None,
    max_pages: int = 2_000,
    html_column: str = "html",
) -> TokenWeights:
    """Count token classes in a hash-based sample of at most ``max_pages`` distinct pages.

    Labels come from ``main_text_column`` (one block per line) where available, and otherwise from
    the page's ``<article>`` or ``<main>`` element. Pages with neither are skipped, and unseen
    classes fall back to their prior. There are only a few hundred classes to collect.
    """
    label_col = (
        F.col(main_text_column) if main_text_column else F.lit(None).cast("string")
    )
    labelled_df = pages.select(
        valid_text_col(html_column).alias("html"), label_col.alias("known")
    )
    sample_df = (
        sample_by_key(
            labelled_df.withColumn("key", F.xxhash64("html")), "key", max_pages
        )
        .groupBy("html")
        .agg(F.max("known").alias("known"))
    )
    schema = "zone string, kind string, element string, in_content long, seen long"
    grouped = sample_df.mapInArrow(_count_classes, schema).groupBy(
        "zone", "kind", "element"
    )
    rows = grouped.agg(F.sum("in_content"), F.sum("seen")).collect()
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in rows})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the best region's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Boilerplate inside the region, such as an ad between paragraphs, is removed.

    Pages are parsed in full regardless of length or depth, and malformed markup is tolerated. Null,
    empty and boilerplate-only HTML yields an empty string. Ties go to the earliest region. All rows
    and other columns are preserved, and empty input produces an empty DataFrame.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch):
                texts = [
                    main_text(html, weights) for html in batch[row_slice].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return with_evaluated(
        pages, "text", F.arrow_udf(extract, "string")(valid_text_col(html_column))
    )


def main_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text from a single page."""
    page = _resolve_suspects(tokenize(html), weights)
    tokens = page.tokens
    classes = _classes(page, _select_landmark(page.tokens))
    scores = {token_class: weights.score(token_class) for token_class in set(classes)}
    start, stop = best_region(
        scores[c] * _token_multiplier(token) for token, c in zip(tokens, classes)
    )
    return "\n".join(
        text for begin, end, text in _blocks(tokens) if begin < stop and end > start
    )


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the maximum-sum subarray, or (0, 0) if no score is positive."""
    best_sum = 0.0
    region = (0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = (start, position + 1)
    return region


def _prior(zone: str, kind: str, element: str) -> float:
    if zone in SUSPECT_ZONE_PRIORS:
        return _prior(CORE, kind, element) * (
            1 if kind == TAG else SUSPECT_ZONE_PRIORS[zone]
        )
    if zone == RIM:
        return {WORD: 0.1, LINK_WORD: 0.01, TAG: 0.3}[kind]
    if zone != CORE:
        return {INSIDE: 0.999, OUTSIDE: 0.01, FURNITURE: 0.0001}[zone]
    if kind == LINK_WORD:
        return 0.1
    return 0.9 if element.lstrip("/") in PROSE_ELEMENTS else 0.5


def _token_multiplier(token: Token) -> int:
    """Return the score multiplier: word count for text, 0 for tags inside boilerplate, else 1."""
    return token.words if not token.tag else 0 if token.place.furniture else 1


def _select_landmark(tokens: Sequence[Token]) -> int:
    """Return the strongest landmark type whose word share exceeds ``LANDMARK_SHARE``, or 0."""
    word_counts: Counter[int] = Counter()
    for token in tokens:
        if token.words and not token.place.furniture and not token.place.in_link:
            word_counts[token.place.landmark] += token.words
    cutoff = LANDMARK_SHARE * word_counts.total()
    return next(
        (kind for kind in (ARTICLE, MAIN, NAMED_CONTENT) if word_counts[kind] > cutoff),
        0,
    )


def _core_box_mask(page: Page, landmark: int) -> list[bool]:
    """Flag boxes with the same path as the box with the most prose, and their descendants."""
    word_counts: Counter[int] = Counter()
    for ctx, _, _, _, count in page.tokens:
        if count and not ctx.furniture and not ctx.in_link and ctx.landmark >= landmark:
            word_counts[
                page.boxes[ctx.box].parent if ctx.block in PROSE_ELEMENTS else ctx.box
            ] += count
    core_box = page.boxes[max(word_counts, key=word_counts.get, default=0)]
    is_core = [core_box.path == 0]
    for box in page.boxes[1:]:
        is_core.append(box.path == core_box.path or is_core[box.parent])
    return is_core


def _classes(page: Page, landmark: int) -> list[TokenClass]:
    classes = []
    is_core = _core_box_mask(page, landmark) if landmark != ARTICLE else None
    for ctx, tag, _, _, _ in page.tokens:
        if ctx.furniture:
            zone = FURNITURE
        elif ctx.landmark < landmark:
            zone = OUTSIDE
        else:
            zone = INSIDE if is_core is None else CORE if is_core[ctx.box] else RIM
        if not tag:
            classes.append((zone, LINK_WORD if ctx.in_link else WORD, ctx.block))
        else:
            is_block_or_link = tag.lstrip("/") in BLOCK_ELEMENTS or tag in ("a", "/a")
            classes.append((zone, TAG, tag if is_block_or_link else "inline"))
    return classes


def _classes_with_suspects(page: Page) -> tuple[list[TokenClass], int]:
    """Return token classes with suspects unresolved, and the landmark selected outside them."""
    strict_page = mark_suspects_as_boilerplate(page)
    landmark = _select_landmark(strict_page.tokens)
    classes = _classes(strict_page, landmark)
    for position, (ctx, *_) in enumerate(page.tokens):
        if ctx.claim.landmark and not ctx.furniture:
            n_signals = (ctx.claim.landmark == ARTICLE) + page.suspects[
                ctx.suspect
            ].is_mixed
            classes[position] = (SUSPECT_ZONES[n_signals], *classes[position][1:])
    return classes, landmark


def _resolve_suspects(page: Page, weights: TokenWeights) -> Page:
    """Mark suspects as boilerplate unless they contain the highest-scoring candidate.

    The candidates are each landmark within a suspect, and the rest of the page.
    """
    if not any(token.place.claim.landmark for token in page.tokens):
        return mark_suspects_as_boilerplate(page)
    classes, landmark = _classes_with_suspects(page)
    scores: dict[tuple[int, LandmarkCandidate], list[float]] = {
        (0, LandmarkCandidate()): []
    }
    for token, token_class in zip(page.tokens, classes):
        if token_class[0] != FURNITURE:
            candidate = token.place.suspect, token.place.claim
            scores.setdefault(candidate, []).append(
                weights.score(token_class) * _token_multiplier(token)
            )

    def score_candidate(candidate: tuple[int, LandmarkCandidate]) -> float:
        start, stop = best_region(scores[candidate])
        # If the rest of the page has no landmark, beating LANDMARK_SHARE of its score is enough.
        return sum(scores[candidate][start:stop]) * (
            1 if candidate[0] or landmark else LANDMARK_SHARE
        )

    return mark_suspects_as_boilerplate(
        page, spared=max(scores, key=score_candidate)[0]
    )


def _blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield (start, stop, text) for each block that contains non-boilerplate words."""
    position = 0
    for ends_block, run in groupby(tokens, lambda token: token.ends_block):
        parts = ["" if token.place.furniture else token.text for token in run]
        if not ends_block and (text := " ".join("".join(parts).split())):
            yield position, position + len(parts), text
        position += len(parts)


def _labelled_region(
    tokens: Sequence[Token], landmark: int, label_text: str | None
) -> range:
    if label_text is not None:
        lines = set(label_text.split("\n"))
        blocks = list(_blocks(tokens))
        start, stop = best_region(
            len(text) * (1 if text in lines else -1) for *_, text in blocks
        )
        return (
            _extend_to_adjacent_tags(tokens, blocks[start][0], blocks[stop - 1][1])
            if stop
            else range(0)
        )
    if landmark not in (ARTICLE, MAIN):
        return range(0)
    content_positions = [
        position
        for position, token in enumerate(tokens)
        if token.place.landmark >= landmark and not token.place.furniture
    ]
    return range(content_positions[0], content_positions[-1] + 1)


def _extend_to_adjacent_tags(tokens: Sequence[Token], start: int, stop: int) -> range:
    """Extend a region over adjacent tags that also occur inside it, such as its opening ``<p>``."""
    region_tags = {token.tag for token in tokens[start:stop]}
    while (
        start > 0
        and tokens[start - 1].tag in region_tags
        and not tokens[start - 1].words
    ):
        start -= 1
    while (
        stop < len(tokens)
        and tokens[stop].tag in region_tags
        and not tokens[stop].words
    ):
        stop += 1
    return range(start, stop)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts: Counter[TokenClass] = Counter()
    total_counts: Counter[TokenClass] = Counter()
    for batch in batches:
        for html, label_text in zip(batch["html"], batch["known"]):
            unresolved_page = tokenize(html.as_py())
            page = _resolve_suspects(unresolved_page, TokenWeights())
            tokens = page.tokens
            landmark = _select_landmark(page.tokens)
            region = _labelled_region(tokens, landmark, label_text.as_py())
            # Also count with the landmark ignored, to learn weights for pages that have none.
            for effective_landmark in {landmark, 0} if region else ():
                for position, token_class in enumerate(
                    _classes(page, effective_landmark)
                ):
                    multiplier = _token_multiplier(tokens[position])
                    total_counts[token_class] += multiplier
                    content_counts[token_class] += multiplier * (position in region)
            unresolved_classes = (
                _classes_with_suspects(unresolved_page)[0] if region else ()
            )
            for position, token_class in enumerate(unresolved_classes):
                if token_class[0] in SUSPECT_ZONES:
                    multiplier = _token_multiplier(unresolved_page.tokens[position])
                    total_counts[token_class] += multiplier
                    content_counts[token_class] += multiplier * (position in region)
    if total_counts:
        columns = zip(
            *((*key, content_counts[key], count) for key, count in total_counts.items())
        )
        names = ["zone", "kind", "element", "in_content", "seen"]
        yield pa.record_batch([pa.array(column) for column in columns], names=names)
