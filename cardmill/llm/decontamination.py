"""Benchmark decontamination in built-in functions alone, by SimHash fingerprints of item-sized windows.

Items and windows are bags of word shingles. A shingle weighs less the more items have it, so that a shared question
template does not make items alike. Fingerprints are taken over the benchmark's own shingles; any other shingle would
add only noise. They are cut into blocks, and two that are within `RADIUS` must have a block within `FLIPS` (Norouzi,
Punjani and Fleet, CVPR 2012), so an equi-join on blocks finds every item within the radius of a window. A window that
holds only part of an item may lie further off. Those are found by the item's rarest shingles, of which it must hold
one, so no leak depends on the radius. The exact weighted share of the item that the window holds then decides.

Windows that cannot win are not fingerprinted. One with too little benchmark weight cannot reach the threshold, and
one that starts on a shingle foreign to all items of its size does no worse for moving on by a word. So the corpus is
read once, and while the benchmark is small enough to broadcast, only its shingles in the corpus are shuffled.
Items too short for a shingle are looked up whole, in a second reading that happens only if there are any.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.expressions import array_sum, null_to_empty
from cardmill.llm.selection import split_by_id
from cardmill.operators.columns import let
from cardmill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from cardmill.workspace import checkpoint, checkpoint_with_metrics

BLOCKS, BLOCK_BITS, FLIPS = 5, 12, 2
FINGERPRINT_BITS = BLOCKS * BLOCK_BITS
# At a similarity of 0.8, fingerprints differ in 6.5 bits on average, with a standard deviation of 2.4.
HAMMING_RADIUS = BLOCKS * (FLIPS + 1) - 1
# The weight of a shingle that one item has, or none. It falls by one, down to 1, as the number of items doubles.
MAX_FEATURE_WEIGHT = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """For each `doc_id` and `item_id` that it leaks, the best window: `similarity`, `first_word` and `distance`.

    `benchmark` has `item_id` and `text`. Words are runs of letters and digits in any case, so layout and punctuation
    hide nothing, and texts are searched whole. A window leaks an item if it holds the share `threshold` of the item's
    shingles, by weight. The similarity ranks such windows and may be lower: it is the weight held, over the weight of
    all the item's shingles and a full weight for every other one in the window. Ties go to the first window; words
    count from 0. An item of fewer than `width` words is one shingle. A text that is null or has no word matches
    nothing. Repeated rows of either table count once, rows that share an id are reported together, and null is an id.
    """
    items, vocabulary, longest = _build_benchmark_index(benchmark, width)
    windows = _build_candidate_windows(
        _explode_shingles(docs, ["doc_id"], width), vocabulary, longest, threshold
    )
    columns = ["doc_id", "place", "span", "features", "item", "distance"]
    near = _match_within_radius(windows, items).select(columns)
    far = _match_beyond_radius(windows, items, threshold).select(columns).distinct()
    details = materialize_and_broadcast_if_small(
        items.select("item", "item_id", "wanted", "weight"), 8 * F.size("wanted")
    )
    candidates = lookup_join(near.union(far), details, "item", "inner")

    held = _total_weight(F.array_intersect("wanted", "features"))
    foreign = F.col("span") - F.size(
        F.filter("features", lambda feature: F.array_contains("wanted", feature))
    )
    similarity = (held / (F.col("weight") + MAX_FEATURE_WEIGHT * foreign)).alias(
        "similarity"
    )
    best = F.max(
        F.struct("similarity", (-F.col("place")).alias("earliness"), "distance")
    )
    return (
        candidates.filter(held / F.col("weight") >= threshold)
        .select("doc_id", "item_id", "place", similarity, "distance")
        .unionByName(_find_short_item_leaks(docs, benchmark, width))
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            (-F.col("best.earliness")).alias("first_word"),
            "best.distance",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, that leak no item. Rows that share an id stay or go together."""
    _, clean = split_by_id(docs, find_leaks(docs, benchmark))
    return clean


def simhash(features: Column) -> Column:
    """The fingerprint of distinct features: each bit is the weighted majority of that bit in their hashes."""

    def with_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.aggregate(
            features,
            F.lit(0),
            lambda lead, one: lead
            + (2 * F.getbit(one, bit) - 1) * _feature_weight(one),
        )
        return 2 * fingerprint + (votes > 0).cast("long")

    return F.aggregate(
        F.sequence(F.lit(FINGERPRINT_BITS - 1), F.lit(0)),
        F.lit(0).cast("long"),
        with_bit,
    )


def _feature_weight(feature: Column) -> Column:
    """A feature is a shingle's hash with its weight in the bits above."""
    return F.shiftright(feature, FINGERPRINT_BITS).cast("int")


def _total_weight(features: Column) -> Column:
    return array_sum(F.transform(features, _feature_weight))


def _words(rows: DataFrame, keys: list[str]) -> DataFrame:
    folded = F.replace(F.lower(null_to_empty()), F.lit("ß"), F.lit("ss"))
    return rows.select(
        *keys,
        F.array_remove(F.split(folded, r"[^\p{L}\p{M}\p{N}]+"), "").alias("words")
    )


def _find_short_item_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    """Every `place` at which a document holds all of an item that has fewer than `width` words."""
    short = (
        _words(benchmark, ["item_id"])
        .filter(F.size("words").between(1, width - 1))
        .distinct()
    )
    short = materialize_and_broadcast_if_small(
        short.select(
            "item_id",
            F.size("words").alias("length"),
            F.xxhash64("words").alias("shingle"),
        )
    )
    lengths = short.agg(F.collect_set("length")).first()[0]
    phrases = (
        _words(docs if lengths else docs.limit(0), ["doc_id"])
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .select("*", F.posexplode("words").alias("place", "first"))
        .withColumn(
            "shingle", F.xxhash64(F.slice("words", F.col("place") + 1, "length"))
        )
        .drop("words", "first")
    )
    found = lookup_join(phrases, short, ["length", "shingle"], "inner")
    return found.select(
        "doc_id",
        "item_id",
        "place",
        F.lit(1.0).alias("similarity"),
        F.lit(0).alias("distance"),
    )


def _explode_shingles(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """A row for the `shingle` at each `place` of each text, which has `total` places."""
    words = _words(rows, keys)
    placed = words.select(
        *keys,
        "words",
        F.posexplode(F.slice("words", width, F.size("words"))).alias("place", "last")
    )
    members = [F.get("words", F.col("place") + step) for step in range(width - 1)]
    shingle = F.shiftrightunsigned(F.xxhash64(*members, "last"), 64 - FINGERPRINT_BITS)
    return placed.select(
        *keys,
        (F.size("words") - width + 1).alias("total"),
        "place",
        shingle.alias("shingle")
    )


def _build_benchmark_index(
    benchmark: DataFrame, width: int
) -> tuple[DataFrame, DataFrame, int]:
    """The fingerprinted items; each shingle's `feature` and the `sizes` of its items; and the largest size.

    An item lists its `wanted` features from the rarest on. Each size comes with the weight of its `lightest` item.
    """
    distinct = benchmark.select(
        "item_id", "text", F.xxhash64("item_id", "text").alias("item")
    ).distinct()
    shingles = checkpoint(
        _explode_shingles(distinct, ["item", "item_id"], width).drop("place").distinct()
    )
    weight = F.greatest(
        MAX_FEATURE_WEIGHT + 1 - F.length(F.bin(F.count("*"))), F.lit(1)
    ).cast("long")
    features = shingles.groupBy("shingle").agg(
        (F.shiftleft(weight, FINGERPRINT_BITS) + F.col("shingle")).alias("feature"),
        F.count("*").alias("holders"),
    )
    items = (
        lookup_join(shingles, features, "shingle")
        .groupBy("item", "item_id", F.col("total").alias("size"))
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "feature")))[
                "feature"
            ].alias("wanted")
        )
        .withColumns(
            {
                "target": simhash(F.col("wanted")),
                "weight": _total_weight(F.col("wanted")),
            }
        )
    )
    items, seen = checkpoint_with_metrics(items, longest=F.max("size"))
    vocabulary = (
        items.select("size", "weight", F.explode("wanted").alias("feature"))
        .groupBy("feature", "size")
        .agg(F.min("weight").alias("lightest"))
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list(F.struct("size", "lightest"))).alias("sizes"))
        .withColumn("shingle", F.col("feature").bitwiseAND((1 << FINGERPRINT_BITS) - 1))
    )
    return (
        items,
        materialize_and_broadcast_if_small(vocabulary, 32 * F.size("sizes")),
        seen["longest"] or 1,
    )


def _build_candidate_windows(
    shingles: DataFrame, vocabulary: DataFrame, longest: int, threshold: float
) -> DataFrame:
    """The windows that could win: `size` shingles from `place`, or the `span` that is left of the text."""
    hits = (
        lookup_join(shingles, vocabulary, "shingle", "inner")
        .repartition("doc_id", "total")
        .distinct()
    )
    onwards = (
        Window.partitionBy("doc_id", "total")
        .orderBy("place")
        .rangeBetween(0, longest - 1)
    )
    starts = hits.withColumn(
        "ahead", F.collect_list(F.struct("place", "feature")).over(onwards)
    )

    def features(size: Column) -> Column:
        return F.filter("ahead", lambda hit: hit["place"] < F.col("place") + size)[
            "feature"
        ]

    def window(size: Column) -> Column:
        span = F.least(size, F.col("total") - F.col("place"))
        return F.struct(
            size.alias("size"), span.alias("span"), features(size).alias("features")
        )

    reachable = F.filter(
        "sizes",
        lambda one: _total_weight(features(one["size"])) / one["lightest"] >= threshold,
    )
    windows = starts.select(
        "doc_id", "place", F.inline(F.transform(reachable["size"], window))
    )
    return checkpoint(
        windows.withColumn("fingerprint", let(F.array_distinct("features"), simhash))
    )


def _match_within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Each window with every `item` of its size whose fingerprint is within the radius, once, and their `distance`."""
    flips = [mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= FLIPS]
    index = (
        items.select(
            "item",
            "size",
            "target",
            F.posexplode(_split_fingerprint(F.col("target"))).alias("block", "exact"),
        )
        .withColumn("flip", F.explode(F.lit(flips)))
        .select(
            "item",
            "size",
            "target",
            "block",
            F.col("exact").bitwiseXOR(F.col("flip")).alias("bits"),
        )
    )
    probes = windows.select(
        "*",
        F.posexplode(_split_fingerprint(F.col("fingerprint"))).alias("block", "bits"),
    )
    difference = F.col("fingerprint").bitwiseXOR(F.col("target"))
    first_near = (
        F.array_position(
            F.transform(
                _split_fingerprint(difference), lambda bits: F.bit_count(bits) <= FLIPS
            ),
            True,
        )
        - 1
    )
    return (
        lookup_join(
            probes,
            materialize_and_broadcast_if_small(index),
            ["size", "block", "bits"],
            "inner",
        )
        .withColumn("distance", F.bit_count(difference))
        .filter((F.col("distance") <= HAMMING_RADIUS) & (F.col("block") == first_near))
    )


def _match_beyond_radius(
    windows: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Each window with every `item` of its size beyond the radius, once for each of its rarest features that it holds.

    The rarest weigh most, so a window that lacks more than the share 1 - `threshold` of them falls short.
    """
    rarest = F.slice(
        "wanted", 1, (F.ceil((1 - threshold) * F.size("wanted")) + 1).cast("int")
    )
    index = items.select("item", "size", "target", F.explode(rarest).alias("feature"))
    probes = windows.withColumn("feature", F.explode(F.array_distinct("features")))
    return (
        lookup_join(
            probes,
            materialize_and_broadcast_if_small(index),
            ["size", "feature"],
            "inner",
        )
        .withColumn(
            "distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("target")))
        )
        .filter(F.col("distance") > HAMMING_RADIUS)
    )


def _split_fingerprint(fingerprint: Column) -> Column:
    mask = (1 << BLOCK_BITS) - 1
    return F.array(
        *(
            F.shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(mask)
            for block in range(BLOCKS)
        )
    )
