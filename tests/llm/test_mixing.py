"""Test token targets against budget redistribution and positions against schedule integrals."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode

from cuffline.llm import mixing, queries
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

RNG = random.Random(6)
SOURCES = ["hot"] * 12 + [
    "",
    "B",
    "a",
    "a",
    "\uffff",
    "\U00010000",
    "\U00010000",
    None,
    None,
]
ROWS = [
    *(
        (n, generate_text(RNG, RNG.randrange(600)), RNG.choice(SOURCES))
        for n in range(500)
    ),
    *((*row, "hot") for row in make_edge_case_rows()),
    (9100, None, "wordless"),
]


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def redistribute_budget(source_sizes: dict, budget: float) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        tokens_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def planned(spark):
    return mixing.build_sampling_plan(
        make_documents_df(spark, ROWS), queries.build_curriculum()
    ).collect()


def test_sampled_tokens_per_source_are_within_half_a_document_of_target(planned):
    source_sizes = Counter()
    sampled_tokens = Counter()
    max_doc_sizes = Counter()
    for entry in planned:
        assert entry.size == count_tokens(entry.row.text) and len(entry.positions) <= 2
        source_sizes[entry.row.source] += entry.size
        sampled_tokens[entry.row.source] += entry.size * len(entry.positions)
        max_doc_sizes[entry.row.source] = max(
            max_doc_sizes[entry.row.source], entry.size
        )
    targets = redistribute_budget(source_sizes, 1.5 * source_sizes.total())
    assert len(planned) == len(ROWS)
    assert {entry.row.source: entry.source_size for entry in planned} == source_sizes
    assert {entry.row.source: entry.target for entry in planned} == pytest.approx(
        targets
    )
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_mix_follows_plan_order_regardless_of_partitioning(spark, planned):
    docs_df = make_documents_df(spark, ROWS[::-1], partitions=5)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        mixed_df = mixing.mix(docs_df, queries.build_curriculum())
        actual = [(row.doc_id, row.text) for row in mixed_df.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    positioned_rows = [
        (position, entry.row) for entry in planned for position in entry.positions
    ]
    assert mixed_df.columns == docs_df.columns
    assert actual == [
        (row.doc_id, row.text) for _, row in sorted(positioned_rows, key=lambda p: p[0])
    ]


def test_source_distribution_follows_schedules(spark):
    docs_df = make_documents_df(spark, [(n, "one", "abcd"[n % 4]) for n in range(6400)])
    schedules = mixing.schedule_by_source({"a": (2, 0), "b": (1,), "c": (0, 0, 4)})
    plan_df = mixing.build_sampling_plan(
        docs_df, mixing.Curriculum(schedules, budget=0.375)
    )
    positions_df = plan_df.select("row.source", explode("positions").alias("position"))
    assert collect_row_counts(positions_df, "source", "int(position * 4)") == {
        **{("a", quarter): count for quarter, count in enumerate((350, 250, 150, 50))},
        **{("b", quarter): 200 for quarter in range(4)},
        **{("c", 2): 200, ("c", 3): 600},
    }


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = make_documents_df(spark, [(1, "a b", "x"), (2, "c", "y")])
    curriculum = mixing.Curriculum(
        mixing.schedule_round_robin((1,)), budget=10, max_epochs=3
    )
    assert collect_row_counts(mixing.mix(docs_df, curriculum), "doc_id") == {
        (1,): 3,
        (2,): 3,
    }


def test_physical_plan_has_no_python_operators(spark, data_root, capsys):
    queries.source_mix(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(position" in plan
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "RDD"))


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.schedule_round_robin((1, -1))


def test_empty_input_returns_no_rows(spark):
    assert mixing.build_sampling_plan(
        make_documents_df(spark, []), queries.build_curriculum()
    ).isEmpty()
