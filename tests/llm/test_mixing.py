import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_targets,
    pivotal_step,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import read_table, collect_dicts, collect_tuples, with_settings


def corpus(count=3_000):
    rng = random.Random(1)
    sources = rng.choices(
        ["big", "b", "Z", "é", None, "tiny"], [60, 15, 10, 8, 6, 1], k=count
    )
    return [
        (doc_id, "w " * rng.randint(1, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_targets(sizes):
    """Compute targets for cyclic weights 1, 2, 3 by iteratively redistributing the excess of capped sources."""
    weights = {
        name: index % 3 + 1
        for index, name in enumerate(
            sorted(sizes, key=lambda name: (name is None, name))
        )
    }
    targets, remaining = {}, sum(sizes.values())
    while capped := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 3 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, rate = by_source[source], target / sizes[source]
        assert all(
            row["source_size"] == sizes[source] and math.isclose(row["target"], target)
            for row in rows
        )
        assert {row["copies"] for row in rows if row["size"]} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 1e-6


def test_pivotal_step_rounds_one_probability_and_preserves_total_and_expectations():
    outcomes = [
        pivotal_step(0.3, 10, 0.6, 25, (step + 0.5) / 1_000) for step in range(1_000)
    ]
    for first, second in outcomes:
        assert 10 * first + 25 * second == pytest.approx(18)
        assert {round(first, 9), round(second, 9)} & {0, 1}
    assert [
        sum(probabilities) / 1_000 for probabilities in zip(*outcomes)
    ] == pytest.approx([0.3, 0.6], abs=1e-3)


def test_redistributes_excess_from_capped_sources(spark):
    sizes = spark.createDataFrame(
        [("a", 10), ("b", 120), (None, 770), ("d", 100)],
        "source string, source_size long",
    )
    weights = spark.createDataFrame(
        [("a", 1), ("b", 1), (None, 1), ("absent", 9)], "source string, weight int"
    )
    targets = collect_tuples(compute_source_targets(sizes, weights), "source", "target")
    assert targets == [(None, 610), ("a", 30), ("b", 360), ("d", 0)]
    capped_targets = collect_tuples(
        compute_source_targets(sizes, weights, share=5), "source", "target"
    )
    assert capped_targets == [(None, 2_310), ("a", 30), ("b", 360), ("d", 0)]


def test_sources_meet_targets_regardless_of_partitioning(spark, either_route):
    docs = documents(spark, corpus())
    plan = plan_mix(docs, jobs.assign_cyclic_weights(docs))
    assert_meets_targets(collect_dicts(plan))
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_tuples(
            plan_mix(docs.repartition(7), jobs.assign_cyclic_weights(docs))
        ) == collect_tuples(plan)


def test_sampling_depends_on_seed_and_has_no_size_bias(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * (100 if doc_id % 2 else 3), None, "s")
            for doc_id in range(4_000)
        ],
    )
    plans = [
        plan_mix(docs, jobs.assign_cyclic_weights(docs), share=0.3, seed=seed)
        for seed in (1, 2)
    ]
    assert collect_tuples(plans[0]) != collect_tuples(plans[1])
    for _, rate in collect_tuples(plans[0].groupBy("size").avg("copies")):
        assert rate == pytest.approx(0.3, abs=0.04)


def test_mixing_replicates_rows_as_planned_on_edge_cases(spark):
    rows = [*corpus(200), *make_edge_case_rows(), (999, None, None, "wordless")]
    docs = with_conflicting_columns(documents(spark, rows))
    weights = jobs.assign_cyclic_weights(docs)
    plan = collect_dicts(plan_mix(docs, weights))
    mixed = mix_sources(docs, weights)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    assert not any(row["copies"] for row in plan if row["size"] == 0)
    assert mixed.dtypes == docs.dtypes
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in collect_dicts(mixed)) == planned_counts


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, jobs.assign_cyclic_weights(docs)).count() == 0


def test_job_meets_targets_on_sample_data(spark, data_dir):
    plan = collect_dicts(jobs.source_mix(spark, str(data_dir / "sf0.01")))
    assert len(plan) == len(read_table(data_dir / "sf0.01", "documents"))
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan)
    assert_meets_targets(plan)
