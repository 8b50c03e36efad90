import random
from fractions import Fraction
from itertools import combinations

import pytest

from loanlab.frames import create_small_dataframe
from loanlab.llm import jaccard_join, queries
from loanlab.llm.components import connected_components
from loanlab.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
    size_boundary,
)
from loanlab.llm.shingles import Similarity
from tests.llm.support import (
    documents,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_source_rows


def smallest_reachable(edges):
    parent = {}

    def find_root(node):
        return find_root(parent[node]) if node in parent else node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return find_root


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_clusters(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    find_root = smallest_reachable(
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if len(set_a & set_b) >= min_similarity * len(set_a | set_b)
    )
    return [
        (doc_id, len(shingle_set), find_root(doc_id))
        for doc_id, shingle_set in shingle_sets
    ]


def near_duplicate_texts(rng):
    """Yield repeatedly mutated texts of varying lengths, so that many pairs fall near any similarity threshold."""
    for seed, length in enumerate([1, 2, 3, 5, 8, 12, 20, 33, 40, 66, 70, 130, 260]):
        variants = [generate_text(seed, length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            num_removed, num_added = (rng.randint(0, 1 + length // 8) for _ in range(2))
            words[position : position + num_removed] = generate_text(
                rng.random(), num_added
            ).split()
            variants.append(words)
        yield from map(" ".join, variants)


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [
        pytest.param(4, 0.85, None, id="boundary by cost"),
        pytest.param(5, 0.8, 0, id="lists only"),
        pytest.param(2, 0.7, 1000, id="subsets only"),
        pytest.param(1, 0.3, 10, id="one common word may do"),
    ],
)
def test_clusters_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    if boundary is not None:
        monkeypatch.setattr(jaccard_join, "size_boundary", lambda _: boundary)
    rng = random.Random(width)
    texts = [*near_duplicate_texts(rng), None, "", " \n", "É b", "é B", "É\tB", "É b"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1]), (2, texts[3])]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "prefix", "component_id"
    )
    clusters = near_duplicate_groups(docs, Similarity(width, threshold, counters=512))
    assert sorted_tuples(clusters.collect()) == sorted_tuples(
        brute_force_clusters(rows, width, threshold)
    )


def test_finds_all_edges_between_distinct_texts(spark):
    rows = list(enumerate(filter(None, near_duplicate_texts(random.Random(7)))))
    first_id_by_set = {}
    expected = []
    for doc_id, text in rows:
        if (shingle_set := frozenset(shingles(text, 5))) in first_id_by_set:
            expected.append((doc_id, first_id_by_set[shingle_set], 1.0))
        else:
            pairs = [
                (
                    doc_id,
                    first_id,
                    len(shingle_set & other_set) / len(shingle_set | other_set),
                )
                for other_set, first_id in first_id_by_set.items()
            ]
            expected += [pair for pair in pairs if pair[2] >= 0.8]
            first_id_by_set[shingle_set] = doc_id
    assert sorted_tuples(
        near_duplicate_links(documents(spark, rows)).collect()
    ) == sorted_tuples(expected)


def test_dedup_applies_exact_threshold_and_keeps_one_row_per_cluster(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
        (None, "no id"),
        (7, None),
    ]
    rows += [
        (6, make_text("c", 100_000)),
        (5, make_text("c", 80_000)),
        (8, make_text("c", 60_000) + " " + make_text("d", 40_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert {row.doc_id for row in deduplicated.collect()} == {1, 3, 4, None, 5, 7, 8}


@pytest.mark.parametrize("decoys", [0, 1])
def test_large_cluster_needs_about_one_comparison_per_member(
    spark, monkeypatch, decoys
):
    """A decoy contains the cluster's full text and looks like its center, but is too long to match any member."""

    def candidates_spy(*args):
        pairs = original_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    pair_counts = []
    original_candidates = jaccard_join._candidates
    monkeypatch.setattr(jaccard_join, "_candidates", candidates_spy)
    base_words = generate_text(1, 200).split()
    passage = generate_text(2, 120)
    near_duplicates = [
        " ".join([*base_words[: 9 + n % 180], f"edit{n}", *base_words[10 + n % 180 :]])
        for n in range(1500)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(n, 40)}" for n in range(10, 2010)
    ] + [" ".join([*base_words, passage])] * decoys
    clusters = near_duplicate_groups(
        documents(spark, list(enumerate(near_duplicates + overlapping_texts)))
    )
    assert sorted(row.component_id for row in clusters.collect()) == [0] * 1500 + list(
        range(1500, 3500 + decoys)
    )
    assert sum(pair_counts) < 3 * 1500


def test_false_cluster_center_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    """The first two texts share edits and so look like cluster centers, but only the last matches every member."""

    def candidates_spy(*args):
        pairs = original_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    def make_variant(prefix, positions):
        return [
            f"{prefix}at{i}" if i in positions else word
            for i, word in enumerate(generate_text(1, 150).split())
        ]

    pair_counts = []
    original_candidates = jaccard_join._candidates
    rng = random.Random(5)
    monkeypatch.setattr(jaccard_join, "_candidates", candidates_spy)
    false_center = make_variant("twin", (40, 90))
    members = [make_variant(n, rng.sample(range(5, 140), 2)) for n in range(300)]
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    false_center,
                    false_center[:-1],
                    *members,
                    make_variant("centre", (70,)),
                ],
            )
        )
    )
    assert sorted_tuples(
        near_duplicate_groups(documents(spark, rows)).collect()
    ) == sorted_tuples(brute_force_clusters(rows, 5, 0.8))
    assert sum(pair_counts) < 8 * len(rows)


def test_inverted_index_excludes_texts_that_only_overlap_much_longer_texts(spark):
    """A single counter cannot distinguish frequencies, like a sketch saturated by a large corpus. Texts are synthetic."""
    words = generate_text("linked", 104).split()
    matching_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, generate_text("tie", 50)),
        (4, generate_text("tie", 49) + " end"),
    ]
    cluster_rows = [(n, f"{generate_text('crowd', 60)} edit{n}") for n in range(10, 50)]
    overlapping_rows = [
        (length * 100 + n, generate_text(n, length))
        for n in range(20)
        for length in (60, 200)
    ]
    edge_case_rows = [
        (None, generate_text(0, 60)),
        (5, None),
        (6, ""),
        (1, generate_text("same id", 30)),
        matching_rows[2],
    ]
    rows = matching_rows + cluster_rows + overlapping_rows + edge_case_rows
    similarity = Similarity(counters=1)
    docs = documents(spark, rows)
    entries = jaccard_join._ShingleSets(docs, similarity).entries()
    assert {entry.doc_id for entry in entries.collect()} == {
        doc_id for doc_id, _ in matching_rows + cluster_rows
    }
    assert sorted_tuples(
        near_duplicate_groups(docs, similarity).collect()
    ) == sorted_tuples(brute_force_clusters(rows, 5, 0.8))


def test_size_boundary_is_cost_based(spark):
    def make_probes(length):
        rows = [
            (size, size, length) for size in (10, 100, 1000) for _ in range(size // 3)
        ]
        return create_small_dataframe(
            spark, rows, "doc_id long, size long, length long"
        )

    assert [size_boundary(make_probes(length)) for length in (1, 20, 2_000)] == [
        0,
        10,
        100,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, tiny_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(tiny_data, "documents")
    ]
    assert sorted_tuples(
        queries.near_copies(spark, tiny_data).collect()
    ) == sorted_tuples(brute_force_clusters(rows, 4, 0.85))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(900, 950)]
        + [(70, 70)]
    )
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    find_root = smallest_reachable(edges)
    nodes = {node for edge in edges for node in edge}
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (node, find_root(node)) for node in nodes if find_root(node) != node
    )
