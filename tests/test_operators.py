"""The balanced operators against brute force, and the plans that they give."""

import random
from itertools import islice, product

import pytest
from pyspark.sql import functions as F

from tests.making import make_archive_df, collect_sorted_rows
from txfeatures.features.counts import with_running_counts
from txfeatures.operators import running
from txfeatures.operators.asof import as_of_join
from txfeatures.operators.bounded import broadcast_if_small, collect_small
from txfeatures.operators.gaps import find_missing_ranges
from txfeatures.operators.graph import connected_components, page_rank
from txfeatures.operators.quantiles import exact_percentiles
from txfeatures.operators.repeat import replicate_rows
from txfeatures.operators.running import (
    SLICE_BITS,
    Skew,
    detect_skew,
    greatest,
    running_over_points,
    add_running_aggregates,
    total,
)
from txfeatures.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    HotKeys,
    find_hot_keys,
    lookup_join,
)
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, USER

SLICE_WIDTH = 2**SLICE_BITS


def make_hot_keys_for_columns(
    spark, columns: tuple[str, ...], rows: list[tuple]
) -> HotKeys:
    """These values of the columns, each with another number of lanes."""
    table = spark.createDataFrame(rows, ", ".join(f"{name} long" for name in columns))
    hashes = table.select(F.xxhash64(*columns)).collect()
    return HotKeys(columns, {value: 2 + n % 3 for n, (value,) in enumerate(hashes)})


def make_hot_keys(spark, *values: int) -> HotKeys:
    return make_hot_keys_for_columns(spark, ("key",), [(value,) for value in values])


def make_hot_slices(spark, keys, slices) -> HotKeys:
    return make_hot_keys_for_columns(
        spark, ("key", running.SLICE), list(product(keys, slices))
    )


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_ties_share_the_count_that_includes_them_all(spark):
    archive = make_archive_df(spark, [(1, 5), (1, 2), (1, 2), (1, 1), (2, 3)])
    expected = [(1, 1, 1), (1, 2, 3), (1, 2, 3), (1, 5, 4), (2, 3, 1)]
    assert (
        collect_sorted_rows(with_running_counts(archive), USER, TIMESTAMP_MILLIS, COUNT)
        == expected
    )


@pytest.mark.parametrize(
    "hot, flooded, slices",
    [
        ((), (), ()),
        ((1,), (), ()),
        ((1, 2), (2, 3), (-3, 0, 1, 4)),
        ((1, 2, 3), (1, 2, 3), (*range(-4, 9), (2**63 - 1) // SLICE_WIDTH)),
    ],
)
def test_the_result_does_not_depend_on_which_keys_are_split(
    spark, hot, flooded, slices
):
    rng = random.Random(1)
    edges = [
        n * SLICE_WIDTH + step for n in range(-3, 6) for step in (-1, 0, 1, 700)
    ] + [2**63 - 1]
    rows = [
        (rng.randint(1, 3), rng.choice(edges), rng.randint(-9, 9)) for _ in range(300)
    ]
    lags = [0, 1, 700, SLICE_WIDTH, 2 * SLICE_WIDTH + 1]

    def so_far(combine, key, limit):
        seen = [value for other, at, value in rows if other == key and at <= limit]
        return combine(seen) if seen else None

    expected = [
        (
            key,
            at,
            value,
            *(so_far(fn, key, at - lag) for fn in (sum, max) for lag in lags),
        )
        for key, at, value in rows
    ]
    aggregates = {
        f"{kind.__name__}_{lag}": kind(F.col("value"), lag)
        for kind, lag in product((total, greatest), lags)
    }
    table = spark.createDataFrame(rows, "key long, at long, value long")
    skew = Skew(make_hot_keys(spark, *hot), make_hot_slices(spark, flooded, slices))
    assert collect_sorted_rows(
        add_running_aggregates(table, ["key"], "at", aggregates, skew)
    ) == sorted(expected)


@pytest.mark.parametrize("hot", [(), (1,), None], ids=["none", "one", "all"])
def test_the_next_position_does_not_depend_on_which_keys_are_split(spark, hot):
    edges = [n * SLICE_WIDTH + step for n in (-3, 0, 1, 5) for step in (-1, 0, 1, 700)]
    expected = [
        (key, at, nth, following)
        for key in (1, 2)
        for nth, (at, following) in enumerate(zip(edges, [*edges[1:], None]), start=1)
    ]
    table = spark.createDataFrame([row[:2] for row in expected], "key long, at long")
    split = None if hot is None else make_hot_keys(spark, *hot)
    linked = running_over_points(
        table, ["key"], "at", {"nth": total(F.lit(1))}, split, "next"
    )
    assert collect_sorted_rows(linked) == expected


def test_the_next_position_is_refused_beside_a_lag(spark):
    with pytest.raises(ValueError, match="lag"):
        running_over_points(
            spark.range(1), [], "id", {"n": total(F.lit(1), lag=1)}, until="next"
        )


def test_hot_keys_and_their_flooded_slices_are_found(spark):
    rows = spark.range(600_000).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "if(id % 3 = 0, 5, id * 1000) AS at"
    )
    skew = detect_skew(rows, ["key"], "at")
    assert set(skew.hot.hashes) == set(make_hot_keys(spark, 0, 1).hashes)
    assert set(skew.flooded.hashes) == set(make_hot_slices(spark, [0], [0]).hashes)


def test_a_small_input_has_no_hot_key(spark):
    assert not find_hot_keys(spark.range(20_000).selectExpr("1 AS key"), ["key"])


def test_without_hot_keys_the_running_count_is_one_shuffle_in_the_jvm(spark):
    plan = get_executed_plan(
        with_running_counts(make_archive_df(spark, [(1, 1), (2, 2)]))
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("hot_time", ["id * 1000", "5L"], ids=["spread", "tied"])
def test_a_user_with_a_third_of_the_rows_is_counted_by_many_tasks(spark, hot_time):
    rows = spark.range(0, 1_200_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, 7, 100 + id % 5000) AS {USER}",
        f"if(id % 3 = 0, {hot_time}, id * 1000) AS {TIMESTAMP_MILLIS}",
    )
    counted = (
        with_running_counts(rows)
        .withColumn("task", F.spark_partition_id())
        .filter(f"{USER} = 7")
    )
    tasks = counted.groupBy("task").agg(
        F.count("*").alias("rows"), F.max(COUNT).alias("top")
    )
    largest, top = tasks.agg(F.max("rows"), F.max("top")).first()
    assert top == 400_000
    assert largest < 400_000 / 3


def test_copies_are_sorted_before_they_are_dealt_out_and_nothing_is_joined(
    spark, small_hot_keys
):
    plan = get_executed_plan(
        with_running_counts(make_archive_df(spark, [(1, 1)] * 9 + [(2, 2)]))
    )
    dealing = plan.partition("monotonically_increasing_id")[2].splitlines()
    assert "Sort" in dealing[1]
    assert "Join" not in plan


def test_tied_rows_are_neither_lost_nor_doubled_when_shuffle_output_is_lost(spark):
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def in_a_new_order_each_time(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )

    tied = session.range(0, 2000, 1, 2).selectExpr(
        "id", f"7 AS {USER}", f"5L AS {TIMESTAMP_MILLIS}"
    )
    counted = with_running_counts(
        tied.mapInArrow(in_a_new_order_each_time, tied.schema)
    )
    arriving = counted.toLocalIterator()
    before_the_loss = list(islice(arriving, 700))
    env = spark.sparkContext._jsc.env()
    env.mapOutputTracker().removeOutputsOnHost(
        env.blockManager().blockManagerId().host()
    )
    rows = sorted(map(tuple, [*before_the_loss, *arriving]))
    assert rows == [(number, 7, 5, 2000) for number in range(2000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_lookup_equals_the_plain_join(spark, small_hot_keys, how):
    keys = [1] * 20 + [None] * 20 + [2] * 20 + [3, 4]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    table = spark.createDataFrame(
        [(1, "a"), (3, "b"), (5, "c")], "key long, name string"
    )
    assert len(find_hot_keys(rows, ["key"]).hashes) == 3
    assert collect_sorted_rows(
        lookup_join(rows, table, ["key"], how)
    ) == collect_sorted_rows(rows.join(table, "key", how))


def test_a_probe_sees_facts_up_to_its_own_position_only(spark):
    facts = spark.createDataFrame(
        [(1, 10), (1, 10), (1, 20), (2, 1)], "key long, at long"
    )
    asked = [(1, 9), (1, 10), (1, 19), (1, None), (None, 30), (3, 30)]
    probes = spark.createDataFrame(asked, facts.schema)
    answers = as_of_join(probes, facts, ["key"], "at", {"seen": total(F.lit(1))})
    seen = {(key, at): count for key, at, count in answers.collect()}
    assert [seen[probe] for probe in asked] == [None, 2, 2, None, None, None]


def test_gaps_are_found_within_and_across_slices(spark):
    present = [1, 2, 5, SLICE_WIDTH - 1, SLICE_WIDTH, 9 * SLICE_WIDTH, None]
    points = spark.createDataFrame([(at,) for at in present], "at long")
    assert collect_sorted_rows(find_missing_ranges(points, [], "at")) == [
        (3, 4, 2),
        (6, SLICE_WIDTH - 2, SLICE_WIDTH - 7),
        (SLICE_WIDTH + 1, 9 * SLICE_WIDTH - 1, 8 * SLICE_WIDTH - 1),
    ]


def test_percentiles_are_values_at_exact_ranks(spark):
    values = sorted(
        random.Random(2).choices([-(2**40), 0, 3, *range(0, 10**7, 10**5)], k=201)
    )
    rows = spark.createDataFrame(
        [(1, v) for v in values] + [(2, 8)], "key int, value long"
    )
    found = exact_percentiles(
        rows, ["key"], "value", {"a": 0, "b": 50, "c": 99, "d": 100}
    )
    expected = (1, 201, values[0], values[100], values[198], values[200])
    assert collect_sorted_rows(found) == [expected, (2, 1, 8, 8, 8, 8)]


def test_many_copies_of_a_row_are_made_by_many_tasks(spark):
    rows = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 10), (4, 1001)], "key int, times long"
    )
    copies = replicate_rows(rows, "times", piece=10).withColumn(
        "task", F.spark_partition_id()
    )
    made = copies.groupBy("key").agg(F.count("*"), F.count_distinct("task"))
    assert sorted(map(tuple, made.collect())) == [(2, 1, 1), (3, 10, 1), (4, 1001, 8)]


def test_sizes_are_checked_before_collecting_or_broadcasting(spark):
    rows = spark.range(4)
    assert len(collect_small(rows, "rows", limit=4)) == 4
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(rows, "rows", limit=3)
    assert broadcast_if_small(rows, limit=3) is rows


def test_components_follow_a_long_shuffled_chain_and_a_star(spark, small_hot_keys):
    chain = random.Random(3).sample(range(1, 401), 400)
    star = [(1000, leaf) for leaf in range(900, 1000)]
    edges = [*zip(chain, chain[1:]), *star, *star, (2000, 2000), (-2, -1)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = (
        [(-1, -2)]
        + [(n, 1) for n in range(2, 401)]
        + [(n, 900) for n in range(901, 1001)]
    )
    assert collect_sorted_rows(found) == expected


def test_page_rank_spreads_the_score_of_a_node_without_edges(spark, small_hot_keys):
    nodes = spark.range(1, 4).toDF("node")
    edges = spark.createDataFrame(
        [(1, 2, 3), (1, 3, 1)], "node long, target long, weight long"
    )
    scores = [
        score for _, score in collect_sorted_rows(page_rank(nodes, edges, 1, 0.85))
    ]
    received = [2 / 9, 2 / 9 + 1 / 4, 2 / 9 + 1 / 12]
    assert scores == pytest.approx([0.05 + 0.85 * share for share in received])
