"""Exact near-duplicate clustering using a size-aware heavy-light join on word shingles.

Matching sets share at least two prefix shingles (see :mod:`loanlab.llm.shingles`), so the problem reduces to an overlap
join. The algorithm follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018): small
sets are joined on their two-shingle subsets, while large sets scan their shingles' posting lists and count overlaps.
The size boundary between the two minimizes the estimated cost. Candidate pairs that pass a bitmap filter are verified
against the full texts.

The join runs in stages, so a large group costs about one comparison per member. First, each set is compared only with
the most central member (the head) of each posting list and clustered around the heads it matches. For lists that remain
skewed, this is repeated with the most central member and one random member. Finally, each set is joined against all
sets outside its own group. Only already connected pairs are skipped, so the groups are the connected components of the
full similarity graph.
"""

import math
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.llm.bloom import BloomFilter, bloom_anti_join
from loanlab.llm.components import connected_components
from loanlab.llm.shingles import Similarity
from loanlab.operators.joins import lookup_join
from loanlab.sources.scratch import materialize, materialize_result

_MIN_PREFIX_OVERLAP = 2
_BOUNDARIES_PER_DOUBLING = 4
# A posting list is skewed if its postings must scan more than this many others on average.
_SHORT_POSTING_LIST_SIZE = 32
# Columns of an inverted index posting. ``limit`` is the largest set size the posting can generate a candidate for.
_POSTING_COLUMNS = ("key", "doc_id", "group", "size", "limit")


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

    Only ``doc_id`` and ``text`` are read, and texts are compared in full regardless of length. Texts that are null or
    contain no words match nothing. Rows sharing an id are treated as one document with the matches of all its texts.
    Rows with a null id have no matches and a null component. Empty input produces an empty result.
    """

    def build() -> DataFrame:
        shingle_sets = _ShingleSets(docs, similarity)
        roots = connected_components(
            shingle_sets.copies.union(_spanning_links(shingle_sets))
        ).toDF("doc_id", "root")
        return shingle_sets.profiles.join(roots, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )

    return materialize_result(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep rows with a null id or the smallest id in their group (see :func:`near_duplicate_groups`), unchanged."""
    groups = near_duplicate_groups(docs, similarity)
    return bloom_anti_join(
        docs,
        F.col("doc_id"),
        groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"),
    )


def near_duplicate_links(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each near-duplicate pair as ``doc_id``, a smaller ``partner`` id and their ``jaccard`` similarity.

    Documents with identical shingle sets are linked, with similarity 1, only to their representative (the smallest id).
    Near duplicates are linked pairwise, so prefer :func:`near_duplicate_groups` for large groups. Nulls, empty texts
    and duplicate ids are handled as in that function.
    """

    def build() -> DataFrame:
        shingle_sets = _ShingleSets(docs, similarity)
        links = shingle_sets.join(
            materialize(_multi_group_posting_lists(shingle_sets.entries()))
        ).union(shingle_sets.copies.withColumn("jaccard", F.lit(1.0)))
        pair_cols = F.greatest("doc_id", "partner").alias("doc_id"), F.least(
            "doc_id", "partner"
        ).alias("partner")
        return links.groupBy(*pair_cols).agg(F.max("jaccard").alias("jaccard"))

    return materialize_result(docs.sparkSession, build)


class _ShingleSets:
    """Shingle sets prepared for a similarity join.

    ``profiles`` covers all input rows. ``copies`` maps exact duplicates to the smallest id with the same shingle set.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity) -> None:
        self._docs = docs.select("doc_id", "text")
        self._similarity = similarity
        self.profiles = materialize(similarity.profiles(self._docs))
        valid_profiles = self.profiles.filter(
            F.col("doc_id").isNotNull() & (F.col("size") > 0)
        )

        representatives = valid_profiles.groupBy("digest").agg(
            F.min("doc_id").alias("partner")
        )
        duplicates = lookup_join(
            valid_profiles.select("doc_id", "digest"), representatives, ["digest"]
        ).filter("doc_id != partner")
        duplicates = materialize(duplicates)
        dedup_key = F.struct("doc_id", "digest")
        self.copies = duplicates.drop("digest")

        prefixes = _shared_prefixes(
            bloom_anti_join(valid_profiles, dedup_key, duplicates.select(dedup_key)),
            similarity,
        )
        parities = valid_profiles.groupBy("doc_id", "size").agg(
            F.explode(F.collect_set("parities")).alias("parities")
        )
        self._prefixes = materialize(prefixes.join(parities, ["doc_id", "size"]))

    def entries(self, groups: DataFrame | None = None) -> DataFrame:
        """Return all inverted index postings. Sets missing from ``groups`` form singleton groups.

        A set's ``centrality`` is higher when fewer unique shingles precede its first shared shingle.
        """
        if groups is None:
            prefixes = self._prefixes.withColumn("group", F.col("doc_id"))
        else:
            prefixes = self._prefixes.join(groups, "doc_id", "left").withColumn(
                "group", F.coalesce("group", "doc_id")
            )
        centrality = (F.array_max("entries.limit") / F.col("size")).alias("centrality")
        return prefixes.select(
            "doc_id", "size", "group", centrality, F.inline("entries")
        )

    def join(self, lists: DataFrame) -> DataFrame:
        """Generate candidate pairs from materialized posting lists and return the verified matches."""
        pairs = materialize(
            self._similarity.plausible(
                _candidates(lists, self._similarity), self._prefixes
            )
        )
        return materialize(
            self._similarity.verified(
                pairs, _prefilter_candidate_texts(pairs, self._docs)
            )
        )


def _spanning_links(shingle_sets: _ShingleSets) -> DataFrame:
    """Return enough links between distinct sets to span every connected component."""

    def find_head_links(postings: DataFrame, *extra_orderings: Column) -> DataFrame:
        return shingle_sets.join(
            materialize(
                _head_indexed_posting_lists(
                    postings, -F.col("centrality"), *extra_orderings
                )
            )
        ).drop("jaccard")

    links = find_head_links(shingle_sets.entries())
    groups = _assign_groups(links)
    previous_cost = math.inf
    for iteration in count():
        lists = materialize(_multi_group_posting_lists(shingle_sets.entries(groups)))
        skewed_keys = _find_skewed_posting_lists(lists)
        (scan_cost,) = skewed_keys.agg(F.sum("work")).first()
        if not scan_cost or scan_cost > previous_cost / 2:
            return links.union(shingle_sets.join(lists).drop("jaccard"))
        # Edits shared with just one other text inflate a set's centrality, so recompute it from skewed lists only.
        centrality = F.max("limit").over(Window.partitionBy("doc_id", "size")) / F.col(
            "size"
        )
        skewed_postings = lookup_join(lists, skewed_keys, ["key"], "semi").withColumn(
            "centrality", centrality
        )
        links = links.union(
            find_head_links(skewed_postings, F.xxhash64("doc_id", F.lit(iteration)))
        )
        groups = connected_components(links).toDF("doc_id", "group")
        previous_cost = scan_cost


def _find_skewed_posting_lists(lists: DataFrame) -> DataFrame:
    """Return the ``key`` and scan cost (``work``) of each skewed posting list.

    Skew is measured per list, because the many short lists would mask a large group in a corpus-wide mean.
    """
    costs = lists.groupBy("key").agg(
        F.count("*").alias("entries"),
        F.sum(F.col("length").cast("double")).alias("work"),
    )
    return costs.filter(
        F.col("work") > _SHORT_POSTING_LIST_SIZE * F.col("entries")
    ).select("key", "work")


def _is_indexable() -> Column:
    """Check whether a posting can match an equal or larger set. The larger set probes, so only these need indexing."""
    return F.col("limit") >= F.col("size")


def _passes_length_filter() -> Column:
    return (F.col("other_size") <= F.col("limit")) & (
        F.col("size") <= F.col("other_limit")
    )


def _shared_prefixes(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's prefix shingles that may match another set, dropping sets below the minimum overlap."""
    postings = profiles.select(
        "doc_id", "size", F.posexplode("prefix").alias("position", "key")
    )
    shared_keys = materialize(
        postings.groupBy("key").count().filter(F.col("count") > 1)
    )
    candidate_postings, _ = BloomFilter.of(shared_keys, F.col("key")).split(
        postings, F.col("key")
    )
    candidate_postings = candidate_postings.withColumn(
        "limit", similarity.largest_partner(F.col("size"), F.col("position"))
    )
    filtered_postings = _filter_postings_by_length(
        candidate_postings,
        materialize(
            shared_keys.filter(F.col("count") > _SHORT_POSTING_LIST_SIZE).select("key")
        ),
    )
    prefixes = filtered_postings.groupBy("doc_id", "size").agg(
        F.collect_set(F.struct("key", "limit")).alias("entries")
    )
    return prefixes.filter(F.size("entries") >= _MIN_PREFIX_OVERLAP)


def _filter_postings_by_length(postings: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Keep postings that share a key with another where the larger set is within the smaller set's ``limit``.

    As the corpus grows, more shingles recur by chance, mostly in texts of very different sizes. Postings for
    ``hot_keys`` are all kept and distributed across partitions to avoid sorting them in a single task.
    """
    flagged = postings.join(hot_keys.withColumn("is_long", F.lit(True)), "key", "left")
    flagged = flagged.withColumn(
        "part", F.when(F.col("is_long"), F.xxhash64("doc_id")).otherwise(F.col("key"))
    )
    size_window = Window.partitionBy("part").orderBy("size")
    fits_smaller = F.col("size") <= F.max("limit").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fits_larger = F.lead("size").over(size_window) <= F.col("limit")
    return (
        flagged.withColumn("fits", fits_smaller | fits_larger)
        .filter("is_long OR fits")
        .select(postings.columns)
    )


def _prefilter_candidate_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the pairs' distinct texts, plus Bloom filter false positives, without shuffling the rest of the corpus."""
    ids = pairs.select(F.explode(F.array("doc_id", "partner")).alias("doc_id"))
    candidate_docs, _ = BloomFilter.of(ids, F.col("doc_id")).split(
        docs.dropna(), F.col("doc_id")
    )
    return candidate_docs.distinct()


def _head_indexed_posting_lists(postings: DataFrame, *orderings: Column) -> DataFrame:
    """Build posting lists that index only the first indexable posting (the head) under each ordering."""
    head_ids = F.array(
        *(F.min_by("doc_id", F.struct(ordering, "doc_id")) for ordering in orderings)
    )
    heads = (
        postings.filter(_is_indexable())
        .groupBy("key")
        .agg(F.array_distinct(head_ids).alias("heads"))
    )
    with_heads = lookup_join(postings, heads, ["key"]).dropna()
    is_head = F.array_contains("heads", F.col("doc_id"))
    return with_heads.select(
        *_POSTING_COLUMNS,
        is_head.alias("findable"),
        (F.size("heads") - is_head.cast("long")).alias("length")
    )


def _multi_group_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span more than one group."""
    size, limit = (F.when(_is_indexable(), F.col(name)) for name in ("size", "limit"))
    group_stats = postings.groupBy("key", "group").agg(
        F.count(size).alias("listed"),
        F.min(size).alias("size"),
        F.max(limit).alias("limit"),
    )
    list_stats = group_stats.groupBy("key").agg(
        F.count("*").alias("groups"),
        F.sum("listed").alias("listed"),
        F.max(F.struct("listed", "group", "size", "limit")).alias("main"),
    )
    with_stats = lookup_join(
        postings, list_stats.filter("groups > 1 AND listed > 0"), ["key"]
    ).dropna()
    with_stats = with_stats.withColumns(
        {"other_size": F.col("main.size"), "other_limit": F.col("main.limit")}
    )
    skipped_count = F.when(
        (F.col("group") != F.col("main.group")) & _passes_length_filter(), 0
    ).otherwise(F.col("main.listed"))
    return with_stats.select(
        *_POSTING_COLUMNS,
        _is_indexable().alias("findable"),
        (F.col("listed") - skipped_count).alias("length")
    )


def _assign_groups(head_links: DataFrame) -> DataFrame:
    """Assign each linked set to the ``group`` of its most-linked head. A head is also a candidate for itself."""
    head_counts = head_links.groupBy("partner").count()
    candidate_heads = lookup_join(head_links, head_counts, ["partner"]).unionByName(
        head_counts.withColumn("doc_id", F.col("partner"))
    )
    return candidate_heads.groupBy("doc_id").agg(
        F.max_by("partner", F.struct("count", "partner")).alias("group")
    )


def _candidates(lists: DataFrame, similarity: Similarity) -> DataFrame:
    """Return pairs of sets from different groups that share at least two shingles passing the length filter.

    In ``lists``, ``findable`` marks the postings to index and ``length`` bounds how many postings each must scan.
    """
    probes = lists.filter(F.col("length") > 0)
    index = lists.filter("findable").select(*_POSTING_COLUMNS)
    boundary = size_boundary(probes)
    small = probes.filter(F.col("size") <= boundary)
    large = probes.filter(F.col("size") > boundary)

    # Subsets and single shingles are both inverted index keys, so one join handles both small and large sets.
    subset_probes = _pairwise_postings(small).withColumn(
        "votes", F.lit(_MIN_PREFIX_OVERLAP)
    )
    shingle_probes = large.select(*_POSTING_COLUMNS, F.lit(1).alias("votes"))
    subset_index = _pairwise_postings(
        index.filter(F.col("size") <= math.floor(boundary / similarity.ratio))
    )
    matches = _probe_index(
        subset_probes.union(shingle_probes), subset_index.union(index)
    )

    pairs = (
        matches.groupBy("doc_id", "partner")
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("votes") >= _MIN_PREFIX_OVERLAP)
    )
    return pairs.drop("votes")


def size_boundary(probes: DataFrame) -> int:
    """Return the maximum set size for subset enumeration, chosen to minimize the estimated total row count.

    A set's scan cost is the total length of its posting lists. Each subset is generated on both sides of the join, and
    its posting list length is estimated as the geometric mean of its bounds: one and a shingle's posting list length.
    One row per size bucket is collected to the driver.
    """
    set_stats = probes.groupBy("doc_id", "size").agg(
        F.count("*").alias("keys"), F.sum("length").alias("scanning")
    )
    enumeration_cost = (
        F.col("keys")
        * (F.col("keys") - 1)
        / 2
        * (2 + F.sqrt(F.col("scanning") / F.col("keys")))
    )
    buckets = set_stats.groupBy(F.ceil(F.log2("size") * _BOUNDARIES_PER_DOUBLING)).agg(
        F.max("size").alias("size"),
        F.sum(enumeration_cost - F.col("scanning")).alias("extra"),
    )
    buckets = sorted(buckets.select("size", "extra").collect())
    return min(
        [
            (0, 0),
            *zip(
                accumulate(row.extra for row in buckets), (row.size for row in buckets)
            ),
        ]
    )[1]


def _pairwise_postings(postings: DataFrame) -> DataFrame:
    """Generate one combined posting for each pair of postings from the same set."""
    members = F.sort_array(F.collect_list(F.struct("key", "limit"))).alias("members")
    postings_by_set = postings.groupBy("doc_id", "group", "size").agg(members)
    exploded = postings_by_set.select(
        "*", F.posexplode("members").alias("earlier", "second")
    )
    subsets = exploded.withColumn(
        "first", F.explode(F.slice("members", 1, F.col("earlier")))
    )
    subset_cols = {
        "key": F.xxhash64("first.key", "second.key"),
        "limit": F.least("first.limit", "second.limit"),
    }
    return subsets.withColumns(subset_cols).select(*_POSTING_COLUMNS)


def _probe_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join each probe to every eligible ``partner`` in its posting list.

    The probe's own group and groups that fail the length filter are pruned before joining individual postings.
    """
    group_bounds = index.groupBy("key", F.col("group").alias("other_group")).agg(
        F.min("size").alias("other_size"), F.max("limit").alias("other_limit")
    )
    candidate_groups = probes.join(group_bounds, "key").filter(
        (F.col("group") != F.col("other_group")) & _passes_length_filter()
    )
    partners = index.toDF("key", "partner", "other_group", "other_size", "other_limit")
    group_probes = candidate_groups.select(
        "key", "other_group", "doc_id", "size", "limit", "votes"
    )
    return group_probes.join(partners, ["key", "other_group"]).filter(
        _passes_length_filter()
    )
