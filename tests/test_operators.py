"""Tests for DataFrame operators: correctness against brute-force results and handling of data skew."""

from itertools import accumulate, pairwise
from pathlib import Path
from random import Random
from time import monotonic
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, collect_sorted_tuples
from tillworks.operators import bloom, counters, lookup, ranking
from tillworks.operators.components import find_connected_components
from tillworks.operators.concurrency import run_concurrently
from tillworks.operators.containment import join_on_substring
from tillworks.operators.staging import new_scratch_folder, stage, staging_scope


def get_max_task_share(df: DataFrame, partition_col: str | None = None) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row[1]
        for row in df.groupBy(partition_col or F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, num_rows: int = 8000) -> DataFrame:
    """Create a DataFrame with a unique `id` where about half of the rows have `key` 0."""
    return spark.range(num_rows).selectExpr("id", "IF(id % 2 = 0, 0, id % 101) AS key")


class TestLookup:
    @pytest.mark.parametrize("how", ["left", "inner"])
    def test_salted_join_matches_plain_join(self, spark, as_if_large, how):
        df = create_skewed_df(spark).withColumn("key", F.nullif("key", F.lit(1)))
        lookup_df = create_df(
            spark,
            "key int, label string",
            [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (500, "e")],
        )
        assert collect_sorted_tuples(
            lookup.lookup(df, lookup_df, ["key"], "id", how)
        ) == collect_sorted_tuples(df.join(lookup_df, "key", how))

    def test_hot_key_is_spread_across_partitions(self, spark, as_if_large):
        df = create_skewed_df(spark)
        lookup_df = df.groupBy("key").count()
        assert (
            get_max_task_share(
                df.join(lookup_df, "key", "left").filter("count > 0 OR count IS NULL")
            )
            > 0.5
        )
        assert (
            get_max_task_share(
                lookup.lookup(df, lookup_df, ["key"], "id").filter(
                    "count > 0 OR count IS NULL"
                )
            )
            < 0.25
        )

    def test_broadcasts_only_tables_within_size_threshold(self, spark, monkeypatch):
        df = create_skewed_df(spark)
        lookup_df = spark.range(1000).toDF("key")
        assert "_salt" not in get_physical_plan(
            lookup.lookup(df, lookup_df, ["key"], "id")
        )
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
        assert "_salt" in get_physical_plan(lookup.lookup(df, lookup_df, ["key"], "id"))
        assert "_salt" in get_physical_plan(
            lookup.lookup(df, lookup_df, ["key"], "id", at_most_bytes=10**9)
        )

    def test_empty_input_returns_empty_result(self, spark, as_if_large):
        assert lookup.lookup(
            create_skewed_df(spark, 0),
            create_skewed_df(spark, 4).drop("id"),
            ["key"],
            "id",
        ).isEmpty()


class TestBloom:
    def test_has_no_false_negatives_and_few_false_positives(self, spark, as_if_large):
        candidate_ids = {
            row.id
            for row in bloom.bloom_prefilter(
                spark.range(20_000), spark.range(0, 20_000, 10), ["id"]
            ).collect()
        }
        assert (
            candidate_ids >= set(range(0, 20_000, 10))
            and len(candidate_ids) < 2000 + 18_000 / 100
        )

    def test_saturated_filter_keeps_all_rows(self, spark, monkeypatch):
        monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
        assert (
            bloom.bloom_prefilter(spark.range(2000), spark.range(1000), ["id"]).count()
            == 2000
        )

    def test_handles_null_keys_duplicate_keys_and_empty_table(self, spark):
        df = create_df(
            spark,
            "id int, name string",
            [(1, "a"), (1, "a"), (None, "b"), (2, None), (None, None)],
        )
        assert collect_sorted_tuples(
            bloom.bloom_prefilter(df, df, ["id", "name"])
        ) == collect_sorted_tuples(df)
        assert bloom.bloom_prefilter(df, df.limit(0), ["id", "name"]).isEmpty()


class TestRanking:
    def test_top_n_limits_hot_key_before_shuffle(self, spark):
        top_df = ranking.top_n_per_key(
            create_skewed_df(spark), ["key"], [F.desc("id")], 2, "rank"
        )
        assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
        assert collect_sorted_tuples(top_df.filter("key = 0"), "rank", "id") == [
            (1, 7998),
            (2, 7996),
        ]

    def test_row_numbers_are_consecutive_and_partitions_are_balanced(
        self, spark, as_if_large
    ):
        numbered_df, row_count = ranking.add_row_numbers(
            create_skewed_df(spark), ["key", F.desc("id")], "number"
        )
        expected = sorted(
            collect_sorted_tuples(create_skewed_df(spark)),
            key=lambda row: (row[1], -row[0]),
        )
        assert collect_sorted_tuples(numbered_df, "number", "id") == [
            (number, row[0]) for number, row in enumerate(expected, 1)
        ]
        assert row_count == len(expected)
        assert (
            get_max_task_share(
                ranking.split_into_sorted_slices(
                    create_skewed_df(spark), ["key", "id"]
                ),
                "slice",
            )
            < 0.3
        )

    @pytest.mark.parametrize(
        ("page", "ids"),
        [(1, range(20)), (3, range(40, 60)), (51, range(1000, 1010)), (52, [])],
    )
    def test_pagination_returns_requested_page(self, spark, page, ids):
        assert [
            row.id
            for row in ranking.get_page(spark.range(1010), ["id"], page, 20).collect()
        ] == list(ids)

    @pytest.mark.parametrize("limit", [0, 1, 7, 25, 28, 30, 31])
    def test_latest_rows_with_tied_and_null_timestamps(self, spark, limit):
        timestamp_expr = "make_timestamp_ntz(2024, 1, id % 4 + 1, 0, 0, 0)"
        df = spark.range(30).selectExpr(
            "id", f"IF(id < 25, {timestamp_expr}, NULL) AS at"
        )
        expected_df = df.orderBy(*ranking.newest_first("at", "id")).limit(limit)
        assert collect_sorted_tuples(
            ranking.get_latest_rows(df, "at", "id", limit)
        ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "inline_terms", [0, 1000], ids=["by fragments", "as a constant"]
)
def test_substring_join_matches_brute_force(spark, inline_terms):
    rng = Random(2)
    texts = ["".join(rng.choices("ab%_é", k=rng.randrange(14))) for _ in range(150)] + [
        None
    ]
    terms = [
        *{"".join(rng.choices("ab%_é", k=rng.randrange(1, 7))) for _ in range(80)},
        "",
        '"\\',
        None,
    ]
    texts_df = create_df(spark, "id int, text string", enumerate(texts))
    terms_df = create_df(spark, "term string", zip(terms))

    expected = [
        (i, term)
        for i, text in enumerate(texts[:-1])
        for term in terms[:-1]
        if term in text
    ]
    assert collect_sorted_tuples(
        join_on_substring(texts_df, "text", terms_df, "term", "id", inline_terms),
        "id",
        "term",
    ) == sorted(expected)


class TestCounters:
    @pytest.fixture
    def steps(self, spark) -> dict[tuple[str, int], list[int]]:
        """Return the deltas for each (key, initial value) pair, skewed toward one hot key."""
        rng = Random(3)
        example_deltas = [-1, 1, 1, -1, -1, -1, 1]
        return {
            ("a", 0): example_deltas,
            ("hot", 3): rng.choices([1, -1], k=3000),
            ("c", 5): [-1] * 9,
        }

    @staticmethod
    def rows(spark, steps) -> DataFrame:
        records = [
            (*key, i, delta)
            for key, deltas in steps.items()
            for i, delta in enumerate(deltas)
        ]
        return create_df(
            spark,
            "key string, start bigint, at int, delta int",
            Random(4).sample(records, len(records)),
        )

    @staticmethod
    def fold(start: int, deltas: list[int]) -> list[int]:
        return list(
            accumulate(deltas, lambda acc, delta: max(acc + delta, 0), initial=start)
        )

    def test_history_matches_sequential_fold(self, spark, as_if_large, steps):
        history_df = counters.compute_counter_history(
            self.rows(spark, steps), ["key"], ["at"], "delta", "start"
        )
        expected = [
            (key, i, *before_after)
            for (key, start), deltas in steps.items()
            for i, before_after in enumerate(pairwise(self.fold(start, deltas)))
        ]
        assert collect_sorted_tuples(
            history_df, "key", "at", "value_before", "value_after"
        ) == sorted(expected)
        assert self.fold(0, steps["a", 0])[1:] == [0, 1, 2, 1, 0, 0, 1]

    def test_applying_summary_returns_final_value(self, spark, as_if_large, steps):
        summary_df = counters.summarise_steps(
            self.rows(spark, steps), ["key", "start"], ["at"], "delta"
        )
        final_values_df = summary_df.select(
            "key", counters.apply_segment(F.col("start"))
        )
        assert collect_sorted_tuples(final_values_df) == sorted(
            (key[0], self.fold(key[1], deltas)[-1]) for key, deltas in steps.items()
        )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    rng = Random(5)
    nodes = rng.sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    pairs = nodes[380:]
    components = [chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *components[2:],
        (999, 999),
        (998, None),
    ]

    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            find_connected_components(
                create_df(spark, "one int, other int", edges * 2), "one", "other"
            )
        )
        == expected
    )


class TestStaging:
    def test_materializes_rows_once_in_shared_scratch_directory(self, spark):
        staged_df = stage(spark.range(5).select(F.expr("uuid()").alias("random")))
        assert collect_sorted_tuples(staged_df) == collect_sorted_tuples(
            staged_df.repartition(2)
        )
        scratch_root = Path(urlparse(new_scratch_folder(spark).path).path).parent
        assert all(
            Path(urlparse(file).path).is_relative_to(scratch_root)
            for file in staged_df.inputFiles()
        )

    def test_scope_cleans_up_only_its_own_files(self, spark):
        unscoped_df = stage(spark.range(3))
        with staging_scope():
            scoped_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
            assert scoped_file.exists()
        assert not scoped_file.exists()
        assert unscoped_df.count() == 3


class TestConcurrency:
    def test_returns_results_in_step_order(self, spark):
        assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
            5,
            "second",
        ]

    def test_failure_cancels_other_steps(self, spark):
        long_running_df = spark.range(0, 10**14, numPartitions=1).selectExpr(
            "max(hash(id))"
        )
        start_time = monotonic()
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, long_running_df.collect, lambda: 1 / 0)
        assert monotonic() - start_time < 60
