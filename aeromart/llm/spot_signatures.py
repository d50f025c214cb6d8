"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke), in built-in functions alone.

Common words are frequent in prose and rare in menus and banners. The chains of content words that
follow them therefore describe what a page says, whatever surrounds it.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.components import find_connected_components, with_component_ids
from aeromart.llm.corpus import let, to_valid_utf8
from aeromart.llm.scratch import Store, stored, working_tables
from aeromart.operators.skew import heaviest, join_with_hot_key_broadcast

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from had has have in is it of on that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los para por se una y
    """.split())
SENTENCE_ENDS = ".!?\n。"
CHAIN_WORDS = 4
JACCARD_THRESHOLD = 0.8
# Keeps rounding from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9
_SLICE_SETS = 1_000
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_BROADCAST_SETS, _BROADCAST_SET_SIZE = 256, 4_096


def signatures(
    text: Column,
    anchors: Collection[str] = STOP_WORDS,
    chain_words: int = CHAIN_WORDS,
    spot_distance: int = 1,
) -> Column:
    """The sorted, distinct hashes of each anchor with the chain of content words after it.

    A chain takes every ``spot_distance``-th content word, in lower case. Of several anchors in a
    row the last counts. The start of a sentence is an anchor too, so that lists and other languages
    have signatures. A text with fewer than two also gets one for the whole text, so the set is
    never empty. A null text is an empty one.
    """
    text = to_valid_utf8(text)
    token = rf"[\p{{L}}\p{{M}}\p{{N}}]+|[{SENTENCE_ENDS}]"
    skipped = sorted({*anchors, *SENTENCE_ENDS})

    def chains(tokens: Column) -> Column:
        def of_content(places: Column) -> Column:
            def chain(place: Column, number: Column) -> Column:
                later = [
                    F.get(places, number + i * spot_distance)
                    for i in range(1, chain_words)
                ]
                words = [F.get(tokens, at) for at in (place - 1, place, *later)]
                return F.when(
                    ~F.get(places, number - 1).eqNullSafe(place - 1), F.xxhash64(*words)
                )

            return F.array_distinct(F.array_compact(F.transform(places, chain)))

        places = F.transform(
            tokens, lambda word, place: F.when(~word.isin(skipped), place)
        )
        return let(F.array_compact(places), of_content)

    def completed(found: Column) -> Column:
        return F.when(F.size(found) > 1, found).otherwise(
            F.array_append(found, F.xxhash64(text))
        )

    tokens = F.regexp_extract_all(F.concat(F.lit("."), F.lower(text)), F.lit(token), 0)
    return F.sort_array(let(let(tokens, chains), completed))


def fingerprint(signature_set: Column) -> Column:
    """A set of signatures as text: 16 hexadecimal digits each."""
    return F.array_join(
        F.transform(signature_set, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def length_partition(size: Column, threshold: float = JACCARD_THRESHOLD) -> Column:
    """A class of set sizes. Sets can reach the threshold only in equal or adjacent classes."""
    if not 0 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0 and 1")
    return F.floor(
        F.log(size) / (_EPSILON - math.log(threshold) if threshold else math.inf)
    )


def thresholded_jaccard(
    left: Column, right: Column, threshold: float = JACCARD_THRESHOLD
) -> Column:
    """The Jaccard similarity of two signature sets if it reaches ``threshold``, else 0.

    Sets whose partitions or sizes rule that out are not intersected. A threshold of 0 prunes none.
    """
    sizes = F.size(left), F.size(right)
    apart = length_partition(sizes[0], threshold) - length_partition(
        sizes[1], threshold
    )
    possible = (F.abs(apart) <= 1) & (
        F.least(*sizes) >= (threshold - _EPSILON) * F.greatest(*sizes)
    )

    def jaccard(shared: Column) -> Column:
        similarity = F.try_divide(shared, sum(sizes) - shared)
        return F.when(similarity >= threshold, similarity)

    return F.zeroifnull(
        F.when(possible, let(F.size(F.array_intersect(left, right)), jaccard))
    )


def with_fingerprints(documents: DataFrame, **options: object) -> DataFrame:
    """Add ``signatures`` and ``fingerprint``, without a shuffle. See :func:`signatures`.

    Texts of any length are read whole, and equal texts get equal results.
    """
    signed = documents.withColumn("signatures", signatures(F.col("text"), **options))
    return signed.withColumn("fingerprint", fingerprint(F.col("signatures")))


def find_duplicate_groups(
    documents: DataFrame, threshold: float = JACCARD_THRESHOLD, **options: object
) -> DataFrame:
    """Each row's ``doc_id`` and ``class_id``: the least id reached by likenesses of ``threshold``.

    No link is lost, yet a group of near copies is not compared pair by pair. The sets in a bucket
    are first compared with one of them, and then only those outside its class with all others.

    Null and empty texts form one class, and repeated rows each get a result. A null id links, but
    names a class only if all of its ids are null. Other columns are ignored.
    """
    if not threshold > 0:
        raise ValueError("the threshold must be above 0")
    signed = documents.select(
        "doc_id", signatures(F.col("text"), **options).alias("signatures")
    )
    with working_tables() as store:
        members = store(
            signed.withColumn("node", F.xxhash64("signatures")), "signatures"
        )
        sets = members.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("members"),
            F.first("signatures").alias("signatures"),
        )
        sets = store(sets, "signature-sets")
        entries = _build_bucket_entries(sets, threshold, store)
        stars = store(
            _verified(entries.select("node", "pivot"), sets, threshold, store), "stars"
        )
        rest = _generate_cross_component_pairs(
            entries, find_connected_components(stars, store), store
        )
        links = stars.union(_verified(rest, sets, threshold, store))
        classes = with_component_ids(
            members.select("doc_id", "node"), sets, links, store
        )
        return stored(classes.select("doc_id", "class_id"), "signature-classes")


def _select_prefix_signatures(
    sets: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Each set's signatures that can be the rarest which it shares with a set like it.

    If one is, neither set's rarer signatures, ``skipped`` in number, are in the other. The two then
    reach the threshold only if each has skipped no more than the other's ``leeway``.
    """
    uses = sets.select("node", F.explode("signatures").alias("signature"))
    counts = store(uses.groupBy("signature").count(), "signature-counts")
    uses = join_with_hot_key_broadcast(
        uses, counts, heaviest(counts, ["signature"], "count")
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
        "by_rarity"
    )
    ranked = uses.groupBy("node").agg(
        by_rarity, F.count("*").alias("size"), _parity_sketch(threshold)
    )
    ranked = ranked.select("*", F.posexplode("by_rarity").alias("skipped", "use"))
    size = F.col("size")
    leeway = F.floor((size - F.col("skipped")) / (threshold * (1 - _EPSILON))) - size
    return ranked.filter((leeway >= 0) & (F.col("use.count") > 1)).select(
        "node",
        "use.signature",
        length_partition(size, threshold).alias("partition"),
        "skipped",
        leeway.alias("leeway"),
        "sketch",
    )


def _parity_sketch(threshold: float) -> Column:
    """An aggregate of a set's signatures, with their ``count`` in the corpus, that rules pairs out.

    Two sets reach the threshold only if the signatures in which they differ are no more than their
    two allowances together. One that no other set has is spent from the start. The others each flip
    a parity bit, so every bit in which two sketches differ shows a further difference.
    """
    signature = F.col("signature")
    is_shared = F.col("count") > 1
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(signature, 64).cast("int")
    )
    word = F.when(is_shared, F.pmod(F.shiftright(signature, 6), len(_PARITY_COLUMNS)))
    parities = [
        F.bit_xor(F.when(word == number, bit).otherwise(0)).alias(name)
        for number, name in enumerate(_PARITY_COLUMNS)
    ]
    share = (1 - threshold) / (1 + threshold) + _EPSILON
    allowance = (share * F.count("*") - F.count_if(~is_shared)).alias("allowance")
    return F.struct(allowance, *parities).alias("sketch")


def _passes_sketch_filter(left: Column, right: Column) -> Column:
    differences = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_COLUMNS
    )
    return differences <= left["allowance"] + right["allowance"]


def _build_bucket_entries(sets: DataFrame, threshold: float, store: Store) -> DataFrame:
    """File each set under its :func:`_prefixes`, in its own length partition and the next.

    An entry also has its bucket's size ``n``, and as ``pivot`` the set that has skipped least. A
    set without leeway even for the pivot is left out, so pages that share only a template, and too
    little of it to be linked, are never paired.
    """
    bucket = F.explode(
        F.array(*[F.xxhash64("signature", F.col("partition") + i) for i in (0, 1)])
    )
    entries = _select_prefix_signatures(sets, threshold, store).withColumn(
        "bucket", bucket
    )
    entries = store(entries.drop("signature", "partition"), "bucket-entries")
    buckets = entries.groupBy("bucket").agg(
        F.min(F.struct("skipped", "node"))["node"].alias("pivot"),
        F.min("skipped").alias("least_skipped"),
        F.count("*").alias("n"),
    )
    buckets = store(buckets.filter(F.col("n") > 1), "shared-buckets")
    shared = join_with_hot_key_broadcast(
        entries, buckets, heaviest(buckets, ["bucket"], "n")
    )
    return store(
        shared.filter(F.col("leeway") >= F.col("least_skipped")), "shared-entries"
    )


def _generate_cross_component_pairs(
    entries: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Pair the sets outside a bucket's largest class with its sets of any other class."""
    rooted = entries.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    rooted = store(rooted.drop("pivot", "least_skipped"), "rooted-entries")
    largest = F.max_by("root", F.struct("count", "root")).alias("largest")
    leaders = rooted.groupBy("bucket", "root").count().groupBy("bucket")
    leaders = store(
        leaders.agg(largest, F.sum("count").alias("size")), "leading-classes"
    )
    outside = join_with_hot_key_broadcast(
        rooted, leaders, heaviest(leaders, ["bucket"], "size")
    )
    # A large bucket is met in slices, each by a copy of its outsiders.
    slices = F.ceil(F.col("n") / _SLICE_SETS)
    outside = outside.filter(F.col("root") != F.col("largest")).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"),
        F.struct("node", "root", "skipped", "leeway", "sketch").alias("outsider"),
    )
    sliced = rooted.withColumn("slice", F.pmod("node", slices))
    pairs = sliced.join(outside, ["bucket", "slice"]).filter(
        "root != outsider.root AND skipped <= outsider.leeway AND outsider.skipped <= leeway"
    )
    pairs = pairs.filter(
        _passes_sketch_filter(F.col("sketch"), F.col("outsider.sketch"))
    )
    return pairs.select(
        F.least("node", "outsider.node"), F.greatest("node", "outsider.node")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """The pairs of nodes, as ``(a, b)``, whose sets reach the threshold."""
    pairs = store(
        pairs.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct(), "candidates"
    )
    degrees = (
        pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    small = sets.filter(F.size("signatures") <= _BROADCAST_SET_SIZE).select("node")
    hubs = store(
        heaviest(degrees.join(small, "node"), ["node"], "count", _BROADCAST_SETS),
        "hubs",
    )
    for end in ("a", "b"):
        table = sets.select(
            F.col("node").alias(end), F.col("signatures").alias(f"{end}_set")
        )
        pairs = join_with_hot_key_broadcast(pairs, table, hubs.toDF(end))
    return pairs.filter(
        thresholded_jaccard(F.col("a_set"), F.col("b_set"), threshold) > 0
    ).select("a", "b")
