import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from loanlab.llm import queries
from loanlab.llm.mixing import golden_ratio_stride, mix_sources, weights_by_name
from tests.llm.support import documents, sorted_tuples, with_conflicting_columns
from tests.support import final_plan, settings, read_source_rows


def redistributed_targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, capping sources at two epochs and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(usage, rows):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = redistributed_targets(sizes)
    assert sorted_tuples(row[:2] for row in usage) == sorted_tuples(
        (row[0], len((row[1] or "").encode().split())) for row in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(
        ["hot", "B", "a", "￮", "\U00010000", None], [30, 1, 8, 3, 12, 5], k=600
    )
    rows = [
        (doc_id, "w " * rng.randrange(80), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, "x y z", None, "a"),
        (1, None, None, "void"),
        (2, "w " * 9_000, None, "hot"),
    ]


def test_mix_meets_source_targets_and_is_deterministic(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "target", "content", "epoch"
    )
    usage = queries.plan_production_mix(docs).usage()
    assert_meets_targets(usage.collect(), rows)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(usage))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_usage = (
            queries.plan_production_mix(documents(spark, rows[::-1]).repartition(5))
            .usage()
            .collect()
        )
    assert sorted_tuples(rerun_usage) == sorted_tuples(usage.collect())


def test_report_meets_targets_on_sample_corpus(spark, tiny_data):
    rows = [tuple(row.values())[:4] for row in read_source_rows(tiny_data, "documents")]
    assert_meets_targets(queries.source_mix(spark, tiny_data).collect(), rows)


def test_blocks_are_full_and_schedule_prefixes_approximate_weights(spark, rows):
    mix = mix_sources(
        documents(spark, rows),
        weights_by_name({"hot": 5, "a": 2, None: 1}),
        0.5,
        3,
        block_tokens=16,
    )
    blocks = defaultdict(list)
    for segment in mix.schedule.orderBy("slot", "position").collect():
        assert segment.position == sum(
            previous.end - previous.start for previous in blocks[segment.slot]
        )
        blocks[segment.slot].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    assert (
        sum(
            sum(part.end - part.start for part in block) != 16
            for block in blocks.values()
        )
        <= 3
    )

    block_counts = Counter()
    for slot, block in blocks.items():
        block_counts[block[0].source] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * weight / 8) < 4
            for source, weight in (("hot", 5), ("a", 2), (None, 1))
        )


def test_whole_documents_are_repeated_by_rounded_epoch_count(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "content", "reached")
    mix = queries.plan_production_mix(docs)
    expected = Counter()
    for row in mix.usage().where("size > 0").collect():
        expected[row.doc_id] += math.floor(row.taken / row.size + 0.5)
    mixed = mix.documents()
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_unreachable_volume_caps_weighted_sources_at_max_epochs(spark):
    docs = documents(
        spark,
        [(1, "a b c", None, "x"), (2, "d", None, "y"), (3, "e f", None, "unweighted")],
    )
    usage = mix_sources(
        docs, weights_by_name({"x": 1, "y": 9}), volume=10, max_epochs=2
    ).usage()
    assert sorted((row.doc_id, row.taken) for row in usage.collect()) == [
        (1, 6),
        (2, 2),
        (3, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = queries.plan_production_mix(documents(spark, []))
    assert mix.usage().collect() == mix.documents().collect() == []


def test_golden_ratio_stride_is_coprime_with_slot_count():
    for num_slots in [*range(1, 300), 30_030, 223_092_870, 10**12]:
        assert math.gcd(golden_ratio_stride(num_slots), num_slots) == 1
