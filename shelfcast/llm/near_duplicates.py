"""Near-duplicate detection with HyperMinHash.

1. Sketch every document and deduplicate documents with identical shingle sets.
2. Split the registers into LSH bands. Documents that match on a band share a bucket.
3. Pair each bucket member only with the bucket's hub (its most central member). A pair matches if it passes both the
   sketch estimate and an exact check on the full texts. This connects even very large clusters in linear time.
4. Skip buckets whose members are now all connected. In the rest, pair members of different groups: exhaustively for
   small buckets, otherwise through an exact prefix filter on their rarest shingles.

No candidate is dropped because of its bucket's size, and pairs already known to be connected are not compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.chunks import per_text
from shelfcast.llm.components import connected_components
from shelfcast.llm.hyperminhash import (
    band_keys,
    estimate_similarity,
    symmetric_difference_lower_bound,
    may_meet_threshold,
    shingle_hashes,
    shingle_parities,
    sketch,
)
from shelfcast.llm.rows import MAX_BROADCAST_KEYS, add_struct_fields
from shelfcast.session import broadcast_if_small, materialize

SMALL_BUCKET_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``%.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text. Words are split on ASCII
    whitespace, and only A-Z are lowercased.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the percentage must lie in (0, 100]"
            )

    def links(self, texts: list[bytes], hub_texts: pa.Array) -> list[bool]:
        """Return whether each pair's exact Jaccard similarity meets the threshold. Both texts must contain words."""
        matches = []
        cached_text = None
        hub_shingles = set()
        for text, hub_text in zip(texts, hub_texts.cast(pa.large_binary()).to_pylist()):
            if hub_text != cached_text:
                cached_text = hub_text
                hub_shingles = self._shingles(hub_text)
            shingles = self._shingles(text)
            overlap = len(shingles & hub_shingles)
            matches.append(
                100 * overlap
                >= self.percent * (len(shingles) + len(hub_shingles) - overlap)
            )
        return matches

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of the given sizes with ``overlap`` shingles in common meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id. Every
    match is verified exactly, and the threshold is inclusive. The false negative rate is about 1e-8 at the threshold
    and falls quickly above it. ``small_bucket_size`` only affects performance.

    Null or empty texts have no shingles and no matches. Rows that share an id are treated as one document, which can
    match through any of their texts. Rows with a null id are excluded from matching: they have a null component and
    are kept. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        add_struct_fields(docs, sketch("text", similarity.shingle_words)).drop("text"),
        "sketches",
    )
    valid = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = valid.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.any_value("registers").alias("registers")
    )
    sets = materialize(sets, "distinct-sets")
    duplicate_edges = (
        valid.join(sets, "fingerprint").select("doc_id", "id").filter("doc_id != id")
    )

    members = _bucket_members(sets, similarity)
    texts = _candidate_texts(docs, members, similarity)
    groups = connected_components(
        _verify_pairs(_pairs_with_hubs(members), texts, similarity)
    )
    unresolved = _multi_group_buckets(members, groups)
    is_small = F.col("bucket_size") <= small_bucket_size
    pairs = _pairs_across_groups(unresolved.filter(is_small))
    pairs = pairs.union(
        _pairs_by_prefix_filter(unresolved.filter(~is_small), texts, similarity)
    )
    components = connected_components(
        groups.union(_verify_pairs(pairs, texts, similarity)).union(duplicate_edges)
    )

    component = F.coalesce("component", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, plus all rows with a null id. Columns are unchanged.

    If several rows share the retained id, the one whose text sorts first is kept.
    """
    kept_ids = find_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return (
        ranked.filter("place = 1")
        .select("row.*")
        .union(docs.filter(F.isnull("doc_id")))
    )


def _bucket_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``id``, ``bucket`` and ``bucket_size`` for shared LSH buckets. ``reach`` sums an id's bucket sizes."""
    bands = sets.select(
        "id",
        F.explode_outer(band_keys("registers", similarity.percent / 100)).alias(
            "bucket"
        ),
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    members = bands.join(materialize(shared_buckets, "shared-buckets"), "bucket")
    return materialize(
        members.withColumn(
            "reach", F.sum("bucket_size").over(Window.partitionBy("id"))
        ),
        "members",
    )


def _candidate_texts(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``id``, ``text`` and ``sketch`` for documents that share a bucket with another document."""
    ids = broadcast_if_small(members.select("id").distinct(), MAX_BROADCAST_KEYS)
    texts = docs.toDF("id", "text").join(ids, "id", "left_semi").distinct()
    sketched = materialize(
        texts.withColumn("sketch", sketch("text", similarity.shingle_words)),
        "candidate-texts",
    )
    return sketched.filter("sketch.n_shingles > 0")


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub: the member with the highest ``reach``, most likely the original."""
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "id"))["id"].alias("hub")
    )
    return (
        members.join(materialize(hubs, "centres"), "bucket")
        .filter("id != hub")
        .select("id", "hub")
    )


def _multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups, each labelled with its ``group``."""
    labelled = members.join(groups, "id", "left").withColumn(
        "group", F.coalesce("component", "id")
    )
    unresolved = (
        labelled.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("divided"))
        .filter("divided")
    )
    labelled = labelled.join(
        materialize(unresolved, "divided-buckets"), "bucket", "left_semi"
    )
    return materialize(
        labelled.select("bucket", "bucket_size", "id", "group"), "divided-members"
    )


def _pairs_across_groups(members: DataFrame) -> DataFrame:
    hubs = members.select(
        "bucket", F.col("id").alias("hub"), F.col("group").alias("hub_group")
    )
    return members.join(hubs, "bucket").filter("group < hub_group").select("id", "hub")


def _pairs_by_prefix_filter(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-group pairs that could match, using a prefix filter to skip those that only share a passage.

    With shingles ordered from rarest to most frequent, the overlap of two sets is at most the number of shingles
    remaining (``left``) in either one from their first common shingle, so that shingle must be in both prefixes
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The larger set of a pair is its hub.

    Variants of a text that fall just below the threshold share even their rare shingles. An overlap bound from their
    parity bitmaps prunes them inside the join (Sandes et al., "Bitmap Filter", 2020), so they are never materialized.
    """
    sets = texts.selectExpr(
        "id", "text", "xxhash64(text) AS variant", "sketch.n_shingles AS size"
    )
    sets = sets.join(members.select("id", "group").distinct(), "id")
    hashes = F.explode_outer(shingle_hashes("text", similarity.shingle_words))
    shingles = materialize(sets.withColumn("shingle", hashes).drop("text"), "shingles")
    shared = materialize(
        shingles.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )

    size, remaining = F.col("size"), F.col("left")
    frequency_window = Window.partitionBy("id", "variant").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = shingles.join(shared, "shingle").withColumn(
        "left", F.row_number().over(frequency_window).cast("long")
    )
    parities = sets.select(
        "id",
        "variant",
        shingle_parities("text", similarity.shingle_words).alias("parities"),
    )
    prefixes = ranked.filter(similarity.allows(remaining, size, remaining)).join(
        parities, ["id", "variant"]
    )
    prefixes = materialize(
        prefixes.select("shingle", "id", "group", "size", "left", "parities"),
        "early-shingles",
    )
    hubs = prefixes.toDF(
        "shingle", "hub", "hub_group", "hub_size", "hub_left", "hub_parities"
    )
    index_prefixes = prefixes.filter(similarity.allows(remaining, size, size))
    hub_size = F.col("hub_size")
    can_match = (size <= hub_size) & similarity.allows(
        F.least(remaining, "hub_left"), size, hub_size
    )

    # Join hubs to each group's best-case bounds first, so a hub is never joined to members of its own group.
    bounds = index_prefixes.groupBy("shingle", "group").agg(
        F.min(size).alias("size"), F.max(remaining).alias("left")
    )
    candidate_groups = hubs.join(bounds, "shingle").filter(
        can_match & (F.col("group") != F.col("hub_group"))
    )
    pairs = candidate_groups.drop("size", "left").join(
        index_prefixes, ["shingle", "group"]
    )
    max_overlap = (
        size
        + hub_size
        - symmetric_difference_lower_bound(F.col("parities"), F.col("hub_parities"))
    ) / 2
    return pairs.filter(
        can_match & similarity.allows(max_overlap, size, hub_size)
    ).select("id", "hub")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the matching (``id``, ``hub``) pairs. Full texts are joined only for pairs that pass the sketch filter."""
    sketch_pairs = _join_pair_values(pairs.distinct(), texts.select("id", "sketch"))
    estimates = add_struct_fields(
        sketch_pairs, estimate_similarity(F.col("ours"), F.col("theirs"))
    )
    candidates = estimates.filter(
        may_meet_threshold(
            similarity.percent / 100, F.col("jaccard"), F.col("n_buckets")
        )
    )
    text_pairs = _join_pair_values(
        candidates.select("id", "hub"), texts.select("id", "text")
    )
    return text_pairs.filter(
        per_text(similarity.links, pa.bool_(), "ours", "theirs")
    ).select("id", "hub")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both sides of each pair.

    The hub is joined last: by then its many rows are wide, so Spark detects the skew and splits the partitions.
    """
    return pairs.join(values.toDF("id", "ours"), "id").join(
        values.toDF("hub", "theirs"), "hub"
    )
