"""Benchmark decontamination by winnowing, using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum of every *w* consecutive k-gram hashes.
Two texts that share ``w + k - 1`` consecutive words therefore share a fingerprint. Document fingerprints are
joined to benchmark fingerprints, and each hit is expanded to full windows and verified by exact match, so no
window is missed and hash collisions cause no false positives.

The corpus is scanned once. If the benchmark fingerprints are small enough to broadcast, only the hits are
shuffled. Otherwise, a Bloom filter drops most non-matching rows before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from contactloom.functions.conditions import first_match
from contactloom.llm.columns import lower_ascii, document_join_condition, text_hash
from contactloom.plans.copies import expand_copies
from contactloom.plans.joins import (
    BLOOM_CANDIDATE_COLUMN,
    broadcast_if_small,
    estimated_bytes,
    mark_bloom_candidates,
)
from contactloom.plans.staging import stage

# Word separators: all ASCII characters except digits and lowercase letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 * 1024 * 1024
# Texts are winnowed in overlapping blocks to keep row size bounded regardless of text length.
BLOCK_WORDS = 256


@dataclass(frozen=True)
class Winnowing:
    """A winnowing scheme that selects a ``gram``-word fingerprint from every ``span`` consecutive words."""

    gram: int
    span: int

    @property
    def width(self) -> int:
        return self.span - self.gram + 1

    def hashes(self, words: Column) -> Column:
        """Hash the k-gram starting at each word."""
        offsets = range(1, self.gram)
        return transform(
            words,
            lambda word, i: xxhash64(
                word, *(get(words, i + offset) for offset in offsets)
            ),
        )

    def lowest(self, hashes: Column, start: Column) -> Column:
        """Return the fingerprint (minimum k-gram hash) of the span beginning at ``start``."""
        span_hashes = [get(hashes, start + offset) for offset in range(self.width)]
        return least(*span_hashes) if self.width > 1 else span_hashes[0]

    def is_new(self, hashes: Column, start: Column) -> Column:
        """Return whether the span at ``start`` selects a different k-gram from the previous span.

        A k-gram stays selected for at most ``width`` spans.
        """
        if self.width == 1:
            return lit(True)
        overlap_min = Winnowing(self.gram, self.span - 1).lowest(hashes, start)
        return (start == 0) | (
            least(get(hashes, start - 1), get(hashes, start + self.width - 1))
            <= overlap_min
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Find where each document contains ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted ``item_ids`` and the
    merged ``spans`` of matched words (zero-based, end-exclusive). Matching is ASCII case-insensitive.

    Null or empty texts have no words, and items with no words or a null ``item_id`` never match.
    The output has one row per input row, including duplicates and rows with a null id. An empty benchmark
    leaves every document clean, and an empty ``documents`` produces an empty result.
    """
    matches = stage(
        _find_benchmark_matches(documents, benchmark, window, gram).drop("text_hash"),
        "contamination",
    )
    return expand_copies(matches, "copies")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or shared with a contaminated row.
    """
    matches = _find_benchmark_matches(documents, benchmark, window, gram).filter(
        "n_hit > 0"
    )
    contaminated_keys = broadcast_if_small(
        stage(matches.select("doc_id", "text_hash"), "contaminated")
    )
    return documents.join(
        contaminated_keys,
        document_join_condition(documents, contaminated_keys),
        "left_anti",
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the match summary for each distinct (id, text) pair, with its input row count in ``copies``."""
    windows = stage(_build_benchmark_windows(benchmark, window), "benchmark-windows")
    # This collects at most ``window`` distinct lengths to the driver.
    schemes = _build_winnowing_schemes(
        [row[0] for row in windows.select(size("words")).distinct().collect()]
        or [window],
        gram,
    )
    window_keys = windows.select(
        _window_fingerprint(schemes).alias("fingerprint"), size("words").alias("length")
    )
    fingerprints = stage(
        window_keys.groupBy("fingerprint").agg(collect_set("length").alias("lengths")),
        "fingerprints",
    )

    # Always keep each document's first row, so clean documents appear in the result without a second scan.
    hits = _document_fingerprints(documents, schemes, window)
    if estimated_bytes(fingerprints) > BROADCAST_BYTES:
        hits = _prefilter_candidates(hits, fingerprints)
    hits = hits.join(
        broadcast_if_small(fingerprints, BROADCAST_BYTES), "fingerprint", "left"
    )
    hits = hits.filter(isnotnull("lengths") | col("is_first"))
    candidates = hits.select(
        "document",
        "is_first",
        posexplode_outer(_candidate_phrases()).alias("number", "extension"),
    )
    candidates = candidates.selectExpr(
        "document", "is_first AND coalesce(number, 0) = 0 AS is_first", "extension.*"
    )
    phrases = windows.select(array_join("words", " ").alias("phrase"), "item_ids")
    # Salt null join keys with a per-document value that matches no item, to avoid skew from clean documents.
    candidates = candidates.withColumn(
        "phrase", coalesce("phrase", concat(lit("#"), F.hash("document")))
    )
    return _summarise(candidates.join(broadcast_if_small(phrases), "phrase", "left"))


def _tokenise() -> Column:
    return array_remove(
        split(
            lower_ascii(coalesce(col("text").cast("string"), lit(""))),
            SEPARATOR_PATTERN,
        ),
        "",
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark window as ``words``, with the ``item_ids`` that contain it."""
    items = benchmark.filter(isnotnull("item_id")).select(
        "item_id", _tokenise().alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - (window - 1), lit(1)))
    windows = items.withColumn(
        "words",
        explode(transform(starts, lambda start: F.slice("words", start, window))),
    )
    return (
        windows.filter(size("words") > 0)
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _build_winnowing_schemes(lengths: list[int], gram: int) -> list[Winnowing]:
    """Build one scheme for all windows of at least ``gram`` words and one per shorter length, in ascending span order."""
    long_lengths = sorted(length for length in lengths if length >= gram)
    short_schemes = [
        Winnowing(length, length) for length in sorted(lengths) if length < gram
    ]
    return short_schemes + [
        Winnowing(gram, min_length) for min_length in long_lengths[:1]
    ]


def _window_fingerprint(schemes: list[Winnowing]) -> Column:
    """Return the fingerprint of a window's first span, using the widest scheme that fits."""
    words = col("words")
    return first_match(
        (size(words) >= s.span, s.lowest(s.hashes(words), lit(0)))
        for s in reversed(schemes)
    )


def _split_into_blocks(documents: DataFrame, window: int) -> DataFrame:
    """Split each ``document`` into one or more overlapping blocks of ``words``, each starting at word offset ``base``."""
    tokenised = documents.select(
        "doc_id", text_hash(documents).alias("text_hash"), _tokenise().alias("words")
    )
    document = struct(
        "doc_id", "text_hash", size("words").cast("long").alias("n_words")
    )
    blocks = transform(
        sequence(lit(0), size("words"), lit(BLOCK_WORDS)),
        lambda base: struct(
            base.alias("base"),
            F.slice("words", base + 1, BLOCK_WORDS + window - 1).alias("words"),
        ),
    )
    return tokenised.select(document.alias("document"), "words").select(
        "document", inline_outer(blocks)
    )


def _document_fingerprints(
    documents: DataFrame, schemes: list[Winnowing], window: int
) -> DataFrame:
    """Return one row per ``fingerprint``, with the ``context`` words covering ``width`` windows from ``start``.

    Minima are computed after exploding to one row per word, because Spark codegen does not apply inside lambdas.
    """

    def select_by_scheme(build_expr: Callable[[Winnowing], Column]) -> Column:
        return first_match(
            (col("span") == scheme.span, build_expr(scheme)) for scheme in schemes
        )

    rows = _split_into_blocks(documents, window).withColumn(
        "span", explode_outer(lit([scheme.span for scheme in schemes]))
    )
    rows = rows.withColumn(
        "hashes", select_by_scheme(lambda scheme: scheme.hashes(col("words")))
    )
    last_position = greatest(
        least(size("words") - col("span"), lit(BLOCK_WORDS - 1)), lit(0)
    )
    rows = rows.withColumn("place", explode_outer(sequence(lit(0), last_position)))
    hashes = col("hashes")
    position = col("place")
    width = select_by_scheme(lambda scheme: lit(scheme.width))
    return rows.filter(
        select_by_scheme(lambda scheme: scheme.is_new(hashes, position))
    ).select(
        "document",
        ((col("base") + position == 0) & (col("span") == schemes[0].span)).alias(
            "is_first"
        ),
        select_by_scheme(lambda scheme: scheme.lowest(hashes, position)).alias(
            "fingerprint"
        ),
        (col("base") + position).alias("start"),
        width.alias("width"),
        F.slice("words", position + 1, width + (window - 1)).alias("context"),
    )


def _prefilter_candidates(rows: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Keep Bloom filter candidates and each document's first row, salting non-candidate join keys to avoid skew."""
    filtered = mark_bloom_candidates(rows, fingerprints.select("fingerprint")).filter(
        col(BLOOM_CANDIDATE_COLUMN) | col("is_first")
    )
    join_key = when(col(BLOOM_CANDIDATE_COLUMN), col("fingerprint")).otherwise(
        xxhash64("document")
    )
    return filtered.withColumn("fingerprint", join_key).drop(BLOOM_CANDIDATE_COLUMN)


def _candidate_phrases() -> Column:
    """Return every ``phrase`` around a hit that could match a benchmark window, with its ``start`` and ``length``."""

    def build_phrases(length: Column) -> Column:
        offsets = F.filter(
            sequence(lit(0), col("width") - 1),
            lambda offset: offset + length <= size("context"),
        )
        return transform(
            offsets,
            lambda offset: struct(
                array_join(F.slice("context", offset + 1, length), " ").alias("phrase"),
                (col("start") + offset).alias("start"),
                length.alias("length"),
            ),
        )

    return flatten(transform("lengths", build_phrases))


def _summarise(candidates: DataFrame) -> DataFrame:
    matched_positions = when(
        isnotnull("item_ids"), expr("sequence(start, start + length - 1)")
    )
    aggregated = candidates.groupBy("document").agg(
        sort_array(array_distinct(flatten(collect_set(matched_positions)))).alias(
            "hit"
        ),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        count_if("is_first").alias("copies"),
    )
    run_starts = F.filter(
        "hit", lambda position, i: ~get("hit", i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        "hit", lambda position, i: ~get("hit", i + 1).eqNullSafe(position + 1)
    )
    spans = zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    n_hit = size("hit").cast("long").alias("n_hit")
    return aggregated.select(
        "document.*", n_hit, "item_ids", spans.alias("spans"), "copies"
    )
