"""Detect benchmark contamination in documents using only built-in Spark functions.

A sliding window with the same length as a benchmark item moves over each document one word at a
time. Windows and items are fingerprinted with a 64-bit SimHash of their words. Multi-index hashing
(Norouzi, Punjani and Fleet, 2012) pairs each window with all same-length items within a Hamming
radius, and these candidates are verified with an exact similarity score.

The score is the weight of the shared shingles divided by the larger of the two total weights. A
shingle found in ``n`` distinct items has weight ``1 / n``, which downweights benchmark boilerplate.
Each window position whose shingle appears in no item has weight 1. A window with too many such
positions cannot match, so it is pruned before fingerprinting. This pruning does not affect recall
and avoids nearly all the work on clean text.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import sanitize_text
from cohortmill.llm.corpus import let, deduplicate_by_key
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.session import get_shuffle_partitions

_SIMHASH_BITS = 64
_MIN_SPAN_LENGTH = 64
# A shingle's code is its hash with its document frequency (item count) packed into these bits.
# Arrays of primitives can be intersected in linear time, unlike arrays of structs.
_DOC_FREQ_MASK = 2**20 - 1


@dataclass(frozen=True)
class MatchConfig:
    """Window-to-item match settings. More ``blocks`` make the index smaller and less selective."""

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 14
    blocks: int = 5


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items``, ``item_ids`` and ``similarity`` for each ``doc_id``.

    ``similarity`` is the score of the best match, or 0 for a clean document. See
    :func:`find_passages` for the handling of nulls, duplicates and other edge cases.
    """
    match_stats = (
        find_passages(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(match_stats, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window for each benchmark item (``item_id, text``) found in each document.

    Output columns are ``doc_id, item_id, start_word`` (0-based), ``n_words, hamming, similarity``.
    Ties go to the earliest window. Words are lowercased sequences of letters, marks and digits. A
    document shorter than an item is treated as a single window.

    Null or empty texts and items shorter than one shingle never match. Documents with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Items with duplicate or
    null ids are searched separately and grouped by id in the output. Other columns are ignored.
    """
    texts = deduplicate_by_key(
        docs.select("doc_id", sanitize_text().alias("text")), "doc_id", "text"
    )
    items, shingle_lookup = _prepare_items(benchmark, config)
    # Safe to collect: a benchmark of n words has fewer than sqrt(2n) distinct item lengths.
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    spans = _find_candidate_spans(
        texts, shingle_lookup, lengths or [config.shingle_words], config
    )
    windows = _fingerprint_windows(spans, lengths, config)
    candidates = _join_within_hamming_radius(windows, items, config)

    item_lookup = Lookup.of(items.select("item", "item_id", "shingles"))
    distinct_hits = F.array_distinct("known")
    window_weight = (
        _total_shingle_weight(distinct_hits)
        + F.col("n_words")
        - (config.shingle_words - 1)
        - F.size("known")
    )
    shared_weight = _total_shingle_weight(F.array_intersect("shingles", "known"))
    similarity = F.round(
        shared_weight
        / F.greatest(window_weight, _total_shingle_weight(F.col("shingles"))),
        12,
    )
    window = F.struct("start_word", "n_words", "hamming", "similarity")
    return (
        item_lookup.join(candidates, ["item"], costly=True)
        .withColumn("similarity", similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.min_by(window, F.struct(-F.col("similarity"), window)).alias("best"))
        .select("doc_id", "item_id", "best.*")
        .where(F.col("similarity") >= config.min_similarity)
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into ``width``-grams, each with its ``position`` and ``shingle`` hash."""
    n_shingles = F.greatest(F.size("words") - (width - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice("words", 1 + offset, n_shingles) for offset in range(width))
    )
    # posexplode_outer stops Spark from inferring a filter that would tokenize each text twice.
    exploded = df.select("*", F.posexplode_outer(ngrams).alias("position", "run"))
    return exploded.withColumn("shingle", F.xxhash64("run")).drop("words", "run")


def _total_shingle_weight(codes: Column) -> Column:
    return F.aggregate(
        codes, F.lit(0.0), lambda acc, code: acc + 1 / code.bitwiseAND(_DOC_FREQ_MASK)
    )


def _simhash_bit_votes(words: Column) -> Column:
    """Return one string of 0s and 1s per bit position, containing that bit of each word's hash."""

    def transpose_bits(hashes: Column) -> Column:
        def extract_bit(bit: Column) -> Column:
            return F.transform(
                hashes, lambda h: F.when(F.getbit(h, bit) > 0, "1").otherwise("0")
            )

        return F.transform(
            F.lit(list(range(_SIMHASH_BITS))),
            lambda bit: F.array_join(extract_bit(bit), ""),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), transpose_bits)


def _simhash(votes: Column, start: Column, n_words: Column) -> Column:
    """Compute the SimHash of ``n_words`` words from ``start`` by strict majority vote per bit."""

    def append_bit(acc: Column, bit_votes: Column) -> Column:
        n_ones = F.octet_length(
            F.replace(F.substr(bit_votes, start + 1, n_words), F.lit("0"))
        )
        return F.shiftleft(acc, 1).bitwiseOR((n_ones * 2 > n_words).cast("bigint"))

    return F.aggregate(votes, F.lit(0).cast("bigint"), append_bit)


def _prepare_items(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, Lookup]:
    """Return the items (``item, item_id, length, fingerprint, shingles``) and a shingle lookup.

    The lookup maps each shingle to its ``code`` and the min and max ``lengths`` of its items.
    """
    tokenized = (
        benchmark.select("item_id", _tokenize(sanitize_text()).alias("words"))
        .where(F.size("words") >= config.shingle_words)
        .withColumns({"item": F.xxhash64("words"), "length": F.size("words")})
    )
    item_shingles = (
        _shingles(tokenized.drop("item_id"), config.shingle_words)
        .drop("position")
        .distinct()
    )
    length_range = F.struct(
        F.min("length").alias("least"), F.max("length").alias("most")
    )
    doc_freq = F.least(F.count("*"), F.lit(_DOC_FREQ_MASK))
    code = (
        F.col("shingle").bitwiseAND(~_DOC_FREQ_MASK).bitwiseOR(doc_freq).alias("code")
    )
    shingle_lookup = Lookup.of(
        item_shingles.groupBy("shingle").agg(code, length_range.alias("lengths"))
    )
    items = tokenized.select(
        "item",
        "item_id",
        "length",
        _simhash(_simhash_bit_votes(F.col("words")), F.lit(0), F.col("length")).alias(
            "fingerprint"
        ),
    )
    codes = F.sort_array(F.collect_list("code")).alias("shingles")
    item_codes = (
        shingle_lookup.join(item_shingles, ["shingle"]).groupBy("item").agg(codes)
    )
    return (
        write_scratch(
            items.join(item_codes, "item").dropDuplicates(["item", "item_id"])
        ),
        shingle_lookup,
    )


def _find_candidate_spans(
    texts: DataFrame, shingle_lookup: Lookup, lengths: list[int], config: MatchConfig
) -> DataFrame:
    """Find the document spans that contain enough benchmark shingles for a match.

    Each span includes the ``words`` and ``hits`` of every window starting between its ``first``
    and ``last`` word, so downstream steps do not depend on document length.
    """
    stride = max(_MIN_SPAN_LENGTH, lengths[-1])
    max_length = lengths[-1]
    tokenized = texts.select("doc_id", _tokenize(F.col("text")).alias("words"))
    doc_shingles = _shingles(tokenized, config.shingle_words)
    span_start = F.col("position") - F.col("position") % stride
    hit = F.struct((F.col("position") - F.col("first")).alias("at"), "code", "lengths")
    spans_by_doc = write_scratch(
        shingle_lookup.join(doc_shingles, ["shingle"], costly=True, selective=True)
        .withColumn("first", F.explode(F.array(span_start, span_start - stride)))
        .where(
            (F.col("first") >= 0)
            & (F.col("position") - F.col("first") < stride + max_length)
        )
        .groupBy("doc_id", "first")
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        .where(
            _enough(F.size("hits"), F.lit(lengths[0]), config) | (F.col("first") == 0)
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "hits")).alias("stretches"))
    )
    candidate_docs = Lookup.of(spans_by_doc.select("doc_id")).join(
        texts, ["doc_id"], selective=True
    )

    def slice_spans(words: Column) -> Column:
        return F.transform(
            "stretches",
            lambda span: span.withField(
                "words", F.slice(words, span["first"] + 1, stride + max_length)
            ),
        )

    return (
        candidate_docs.join(spans_by_doc, "doc_id")
        .select("doc_id", F.inline(let(_tokenize(F.col("text")), slice_spans)))
        .where(
            _enough(F.size("hits"), F.least(F.size("words"), F.lit(lengths[0])), config)
        )
        .withColumn("last", F.col("first") + stride - 1)
        .repartition(get_shuffle_partitions(texts.sparkSession), "doc_id", "first")
    )


def _enough(n_hits: Column, n_words: Column, config: MatchConfig) -> Column:
    """Check whether a window of ``n_words`` with ``n_hits`` benchmark shingles could match."""
    return n_hits >= (config.min_similarity - 1e-9) * (
        n_words - (config.shingle_words - 1)
    )


def _fingerprint_windows(
    spans: DataFrame, lengths: list[int], config: MatchConfig
) -> DataFrame:
    """Return ``doc_id, length, start_word, n_words, known, fingerprint`` per candidate window.

    Each word is hashed once per span, and a prefix sum gives the hit count of any window.
    """
    gaps = F.zip_with(
        F.array_prepend(F.col("hits.at"), -1),
        F.array_append(F.col("hits.at"), F.size("words")),
        lambda prev_pos, next_pos: next_pos - prev_pos,
    )
    cumulative_hits = F.flatten(
        F.transform(gaps, lambda gap, n_hits: F.array_repeat(n_hits, gap))
    )
    span_features = spans.select(
        "doc_id",
        "first",
        "last",
        F.size("words").alias("size"),
        F.col("hits.code").alias("hits"),
        F.col("hits.lengths").alias("lengths"),
        cumulative_hits.alias("before"),
        _simhash_bit_votes(F.col("words")).alias("votes"),
    )
    width = F.col("n_words")
    prefix_sums = F.col("before")

    def is_candidate_length(length: Column) -> Column:
        eligible_hits = F.filter(
            "lengths", lambda bounds: length.between(bounds["least"], bounds["most"])
        )
        fits_span = (length <= F.col("size")) | (F.col("first") == 0)
        return fits_span & _enough(
            F.size(eligible_hits), F.least(length, F.col("size")), config
        )

    def count_hits(start: Column) -> Column:
        return (
            prefix_sums[start + width - (config.shingle_words - 1)] - prefix_sums[start]
        )

    def build_window(start: Column) -> Column:
        return F.struct(
            (F.col("first") + start).alias("start_word"),
            F.slice("hits", prefix_sums[start] + 1, count_hits(start)).alias("known"),
            _simhash(F.col("votes"), start, width).alias("fingerprint"),
        )

    candidate_lengths = F.filter(F.lit(lengths).cast("array<int>"), is_candidate_length)
    starts = F.sequence(
        F.lit(0), F.least(F.col("last") - F.col("first"), F.col("size") - width)
    )
    candidate_starts = F.filter(
        starts, lambda start: _enough(count_hits(start), width, config)
    )
    return (
        span_features.withColumn("length", F.explode(candidate_lengths))
        .withColumn("n_words", F.least("length", "size"))
        .select(
            "doc_id",
            "length",
            "n_words",
            F.inline(F.transform(candidate_starts, build_window)),
        )
    )


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window once to every same-``length`` ``item`` in the radius, adding ``hamming``.

    Fingerprints within the radius differ by at most ``radius // blocks`` bits in at least one
    block. Each item block is therefore indexed under every value within that distance, and windows
    probe the index with their exact block values.
    """
    block_radius = config.radius // config.blocks
    boundaries = [
        _SIMHASH_BITS * block // config.blocks for block in range(config.blocks + 1)
    ]
    blocks = [range(low, high) for low, high in pairwise(boundaries)]
    masks = [_bit_mask(bits) for bits in blocks]
    flips_sql = ", ".join(
        f"struct({block} AS block, {_bit_mask(flipped_bits)}L AS flip)"
        for block, bits in enumerate(blocks)
        for n_flips in range(block_radius + 1)
        for flipped_bits in combinations(bits, n_flips)
    )
    block_value = F.col("fingerprint").bitwiseAND(
        F.lit(masks).cast("array<bigint>")[F.col("block")]
    )
    index = Lookup.of(
        items.select("item", "length", "fingerprint")
        .distinct()
        .select("*", F.expr(f"inline(array({flips_sql}))"))
        .withColumn("value", block_value.bitwiseXOR(F.col("flip")))
        .select(
            "length", "block", "value", "item", F.col("fingerprint").alias("target")
        )
    )
    probes = windows.withColumn("block", F.explode(F.lit(list(range(config.blocks)))))
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("target"))
    first_match_conditions = (
        (F.col("block") <= block)
        | (F.bit_count(diff_bits.bitwiseAND(mask)) > block_radius)
        for block, mask in enumerate(masks)
    )
    return (
        index.join(
            probes.withColumn("value", block_value),
            ["length", "block", "value"],
            costly=True,
        )
        .withColumn("hamming", F.bit_count(diff_bits))
        .where(reduce(and_, first_match_conditions, F.col("hamming") <= config.radius))
        .select(*windows.columns, "item", "hamming")
    )


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == _SIMHASH_BITS - 1 else 1 << bit for bit in bits)
