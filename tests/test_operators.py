"""Check distributed operators against brute force, including skewed input and large-data code paths."""

import itertools
import random

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from gapscout.operators import kmeans
from gapscout.operators.components import connected_components
from gapscout.operators.guards import require_not_null
from gapscout.operators.joins import lookup_join, salted_join, materialize_group_stats
from gapscout.operators.neighbours import find_most_similar, search_cells
from gapscout.operators.quantiles import exact_quantiles
from gapscout.operators.ranking import (
    compute_group_cutoffs,
    rank_within_groups,
    top_n_per_group,
    filter_by_cutoff,
)
from gapscout.operators.scaling import standardize
from gapscout.operators.spelling import link_similar_names
from tests.support import (
    assert_same_rows,
    make_df,
    reference_kmeans,
    physical_plan,
    collect_sorted,
    squared_distances,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 50) AS key", "hash(id) / 1e6 AS value"
    )


def make_points_df(spark, coordinates):
    return make_df(
        spark, [(list(point),) for point in coordinates], "point array<double>"
    )


def reference_components(edges):
    """Return the connected components, computed locally by merging node sets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    facts_df = skewed.withColumn("key", F.expr("nullif(key, 7)"))
    lookup_df = make_df(
        spark,
        [(0, "hot"), (0, "twice"), (3, "cold"), (None, "null"), (99, "unused")],
        "key int, x string",
    )
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how, rows_per_salt=500),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(
        skewed, spark.range(50).toDF("key"), ["key"], rows_per_salt=200
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(key = 0) AS hot"))
        .collect()
    )
    assert max(row.hot for row in partition_counts) < 5_000


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 20_000, 1, 40).selectExpr("id DIV 20000 AS key")
    joined_df = salted_join(
        duplicates_df, spark.range(50).toDF("key"), ["key"], rows_per_salt=200
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


@pytest.mark.parametrize(
    ("max_bytes", "max_rows", "shuffles"), [(60_000, 50, False), (40_000, 10, True)]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, configure, max_bytes, max_rows, shuffles
):
    configure(
        {
            "spark.gapscout.broadcast.lookupBytes": max_bytes,
            "spark.gapscout.broadcast.summaryRows": max_rows,
        }
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "repeat('x', 1000) AS padding")
    assert (
        "SortMergeJoin" in physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    ) == shuffles
    assert (
        "SortMergeJoin"
        in physical_plan(skewed.join(materialize_group_stats(lookup_df), "key"))
    ) == shuffles
    assert materialize_group_stats(lookup_df).count() == 50


def test_ranks_are_consecutive_across_partitions(skewed):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy("key")
    ranked_df = rank_within_groups(skewed, ["key"], order, "rank", "size")
    window_columns = {
        "rank": F.row_number().over(window.orderBy(*order)),
        "size": F.count("*").over(window),
    }
    assert_same_rows(ranked_df, skewed.withColumns(window_columns))
    assert (
        ranked_df.where("key = 0").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2, "rank")
    assert collect_sorted(top_df.where("key = 0"), "rank", "id") == [
        (1, 19_998),
        (2, 19_996),
    ]
    assert "WindowGroupLimit" in physical_plan(top_df).partition("Exchange")[2]


@pytest.mark.parametrize(
    "value",
    [
        "value",
        "round(value, -3)",
        "IF(key = 3 OR id < 6, NULL, IF(key = 5 OR id < 99, double('NaN'), value))",
    ],
    ids=["distinct", "tied", "undefined"],
)
def test_cutoffs_preserve_top_n_including_small_and_duplicated_groups(skewed, value):
    df = skewed.selectExpr("IF(id > 19996, -1, key) AS key", f"{value} AS value", "id")
    df = df.union(df.where("key IN (-1, 7)"))
    order = ["value", "id"]
    filtered_df = filter_by_cutoff(
        df.join(compute_group_cutoffs(df, ["key"], F.col("value"), ["id"], 10), "key"),
        F.col("value"),
    )
    assert_same_rows(
        top_n_per_group(filtered_df, ["key"], order, 10, "rank"),
        top_n_per_group(df, ["key"], order, 10, "rank"),
    )
    assert compute_group_cutoffs(
        df.limit(0), ["key"], F.col("value"), ["id"], 10
    ).isEmpty()


@pytest.mark.parametrize(
    "value", ["value", "round(value, -3)"], ids=["distinct", "tied"]
)
def test_quantiles_are_exact_with_low_accuracy_sketch(skewed, value):
    df = skewed.selectExpr(
        "IF(id = 1, -1, key) AS key", f"IF(id = 2, NULL, {value}) AS value"
    )
    values = df.toPandas().groupby("key").value
    quantiles = [0.0, 0.37, 0.95, 1.0]
    actual_rows = exact_quantiles(
        df, ["key"], "value", quantiles, accuracy=100
    ).collect()
    assert len(actual_rows) == len(values) * len(quantiles)
    for row in actual_rows:
        assert row.value == pytest.approx(
            values.get_group(row.key).quantile(row.quantile)
        )


def test_quantiles_are_exact_for_group_sizes_near_sketch_threshold(spark):
    groups_df = spark.range(45, 140).selectExpr(
        "id AS key", "explode(sequence(1, id)) AS n"
    )
    df = groups_df.selectExpr("key", "hash(key, n) / 1e6 AS value").repartition(
        4, "value"
    )
    values = df.toPandas().groupby("key").value
    for row in exact_quantiles(
        df, ["key"], "value", [0.01, 0.1, 0.5, 0.9, 0.99], accuracy=50
    ).collect():
        assert row.value == pytest.approx(
            values.get_group(row.key).quantile(row.quantile)
        )


def test_zscores_use_population_stddev(spark):
    df = make_df(
        spark,
        [("a", 1.0, 0.1), ("a", 2.0, 0.1), ("b", 3.0, 0.1)],
        "part string, x double, constant double",
    )
    global_zscores = standardize(df, ["x", "constant"]).orderBy("x").toPandas()
    assert_allclose(
        global_zscores[["z_x", "z_constant"]].T, [[-(1.5**0.5), 0, 1.5**0.5], [0, 0, 0]]
    )
    assert collect_sorted(standardize(df, ["x"], ["part"]), "x", "z_x") == [
        (1, -1),
        (2, 1),
        (3, 0),
    ]


def test_require_not_null_raises_on_null(spark):
    with pytest.raises(PySparkException, match="state must not be null"):
        require_not_null(
            make_df(spark, [("QB",), (None,)], "state string"), ["state"]
        ).collect()


def test_connected_components_on_long_chain_star_and_cycle(spark):
    edges = [
        *itertools.pairwise(range(100)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2001, 2000),
        (2000, 2001),
    ]
    labels = connected_components(
        make_df(spark, [*edges, (3000, 3000)], "a int, b int")
    ).toPandas()
    assert labels.node.is_unique
    assert {
        frozenset(nodes) for _, nodes in labels.groupby("component").node
    } == reference_components(edges)


@pytest.mark.parametrize(
    ("letters", "lengths", "crowd"),
    [("abcdé𝔞", range(1, 11), 100), ([chr(0x4E00 + n) for n in range(900)], [3], 1)],
    ids=["compared", "crowded"],
)
def test_similar_name_components_match_all_pairs_comparison(
    spark, letters, lengths, crowd
):
    rng = random.Random(1)
    rows = {
        (rng.randrange(2), "a" + "".join(rng.choices(letters, k=rng.choice(lengths))))
        for _ in range(300)
    }
    names_df = make_df(spark, sorted(rows), "scope int, name string")
    pairs_df = (
        names_df.toDF("scope", "a")
        .join(names_df.toDF("scope", "b"), "scope")
        .where("levenshtein(a, b) IN (1, 2)")
    )
    expected_components = reference_components(collect_sorted(pairs_df, "a", "b"))
    assert len(expected_components) > 1
    assert (
        reference_components(
            link_similar_names(names_df, "scope", "name", crowd).collect()
        )
        == expected_components
    )


def test_kmeans_finds_small_outlier_cluster(spark):
    true_centres = np.repeat(
        [[0.0, 0.0], [10.0, 0.0], [0.0, 900.0]], [4000, 2000, 3], axis=0
    )
    points_df = make_points_df(
        spark, true_centres + np.random.default_rng(0).normal(size=true_centres.shape)
    )
    best_run = min(
        kmeans.run_lloyd(points_df, kmeans.init_centres(points_df, [3], 10, seed=42)),
        key=lambda run: run.cost,
    )
    sizes_df = kmeans.with_labels(points_df, [best_run]).groupBy("labels").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [3, 2000, 4000]


def test_kmeans_initialization_does_not_depend_on_partitioning(spark):
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(2000, 3)))
    single_partition, multi_partition = (
        kmeans.init_centres(points_df.repartition(n), [4], 3, seed=1) for n in (1, 7)
    )
    assert_allclose(single_partition, multi_partition)


def test_kmeans_matches_reference_and_keeps_empty_cluster_centre(spark):
    coordinates = np.random.default_rng(0).normal(size=(60, 2))
    initial_centres = np.vstack([coordinates[:3], [50.0, 50.0]])
    [run] = kmeans.run_lloyd(make_points_df(spark, coordinates), [initial_centres])
    labels, centres = reference_kmeans(coordinates, initial_centres)
    assert_allclose(run.means, centres)
    assert run.cost == pytest.approx(((coordinates - centres[labels]) ** 2).sum())


@pytest.mark.parametrize(("different", "copies"), [(600, 300), (2, 0)])
def test_exhaustive_search_finds_exact_neighbours_with_duplicate_and_zero_vectors(
    spark, different, copies
):
    vectors = np.vstack(
        [
            np.random.default_rng(0).normal(size=(different, 3)),
            np.ones((copies, 3)),
            np.zeros((2, 3)),
        ]
    )
    df = make_df(
        spark,
        [(n, *vector) for n, vector in enumerate(vectors)],
        "n int, x double, y double, z double",
    )
    matches = (
        find_most_similar(df, ["n"], ["x", "y", "z"], 5, reach=1)
        .toPandas()
        .sort_values(["n", "match_rank"])
    )
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    assert not matches.duplicated(["n", "match_n"]).any()
    assert_allclose(matches.similarity, cosines[matches.n, matches.match_n], atol=1e-12)
    assert_allclose(
        matches.similarity,
        -np.sort(-cosines)[:, : min(5, len(vectors) - 1)].ravel(),
        atol=1e-12,
    )


def test_near_duplicate_vectors_are_matched_as_duplicates(spark):
    near_duplicates_df = spark.range(3000).selectExpr(
        "id", "1 + id * 1e-11 AS x", "2D AS y"
    )
    matches = find_most_similar(near_duplicates_df, ["id"], ["x", "y"], 5).toPandas()
    assert len(matches) == 3000 * 5 and (matches.id != matches.match_id).all()
    assert_allclose(matches.similarity, 1, rtol=1e-12)
    assert matches.match_id.nunique() < 20


def test_kmeans_converges_on_large_input(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    coordinates = np.random.default_rng(0).normal(size=(6000, 2)) * [3, 1]
    points_df = make_points_df(spark, coordinates).repartition(2)
    initializations = kmeans.init_centres(points_df, [3], 3, seed=42)
    assert len({centres.tobytes() for centres in initializations}) == 3
    for run in kmeans.run_lloyd(points_df, initializations):
        labels = squared_distances(coordinates, run.centres).argmin(axis=1)
        assert (
            labels == squared_distances(coordinates, run.means).argmin(axis=1)
        ).all()
        assert_allclose(
            run.means, [coordinates[labels == label].mean(axis=0) for label in range(3)]
        )


def largest_task_share(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_oversized_cell_search_is_exact_and_split_across_tasks(spark):
    points_df = spark.range(300).selectExpr(
        "struct(id) AS id", "array(cos(id / 999), sin(id / 999)) AS unit"
    )
    matches_df = search_cells(points_df, total=1, count=2, reach=1, rows_per_task=50)
    assert largest_task_share(matches_df) < 0.6
    assert matches_df.where("abs(id.id - match.id) = 1").count() == 2 * 299


def test_oversized_name_block_is_split_across_tasks(spark):
    names_df = spark.range(800).selectExpr(
        "0 AS scope", "repeat('long name ', 6) || string(id + 100) AS name"
    )
    assert largest_task_share(link_similar_names(names_df, "scope", "name")) < 0.45


def test_salted_join_spreads_hot_keys_using_precomputed_counts(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = salted_join(
        skewed, spark.range(50).toDF("key"), ["key"], counts=counts_df
    )
    assert joined_df.count() == 20_000 and largest_task_share(joined_df) < 0.5


def test_connected_components_span_partitions(spark):
    edges_df = (
        spark.range(3000)
        .selectExpr("id AS a", "IF(id < 2000, id + 2, 2500) AS b")
        .where("a NOT IN (1998, 1999)")
    )
    assert (
        collect_sorted(
            connected_components(edges_df).groupBy("component").count(), "count"
        )
        == [(1000,)] * 3
    )
