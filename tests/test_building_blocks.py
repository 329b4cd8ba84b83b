"""The shared folder, incremental tables, skew-proof joins and ranks, and graph contraction."""

from types import SimpleNamespace
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, spark_partition_id

from pointframe import storage
from pointframe.functions.expressions import double_sql, text_sql
from pointframe.jobs.clouds.custom import split_by_class
from pointframe.jobs.registry import load_equivalent_sql
from pointframe.jobs.spatial.layouts import octree_levels
from pointframe.operators.graphs import (
    connected_components,
    path_positions,
    spanning_edges,
)
from pointframe.operators.layout import with_detail_level
from pointframe.operators.ranking import with_sort_rank
from pointframe.operators.skew import skew_safe_join, find_hot_keys
from pointframe.runtime import (
    materialize,
    materialize_step,
    meanwhile,
    release,
    scratch_scope,
    shared_folder,
)
from pointframe.sources.incremental import BatchTable, KeyedTable, publish_version
from pointframe.sources.outputs import write_clustered
from tests.support.archives import assert_same_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in unquote(file) for file in files
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = unquote(materialize(outer_df).inputFiles()[0])
        assert storage.exists(file)
    assert outer_df.count() == 3 and not storage.exists(file)


def test_background_step_inherits_scratch_scope_and_propagates_errors(spark):
    with scratch_scope():
        with meanwhile(materialize, spark.range(3)) as future:
            assert spark.range(5).count() == 5
        assert future.done() and future.result().count() == 3
        file = unquote(future.result().inputFiles()[0])
    assert not storage.exists(file)
    with meanwhile(
        lambda df: df.missing, spark.range(3)
    ) as failing_future, pytest.raises(AttributeError):
        failing_future.result()


def test_materialize_step_and_release_delete_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    scratch_files = []

    def step(df):
        scratch_files.extend(materialize(df).inputFiles())
        return df

    result_df = materialize_step(step, input_df)
    assert result_df.count() == 3 and not storage.exists(unquote(scratch_files[0]))
    file = unquote(result_df.inputFiles()[0])
    release(input_df, result_df)
    assert input_df.count() == 3 and not storage.exists(file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("path", ["/a b/c", "file:/a b/c", "file:///a b/c"])
def test_local_paths_resolve_with_or_without_file_scheme(path):
    assert storage.is_mounted(path) and storage.to_absolute_path(path) == "/a b/c"


def test_sql_literals_round_trip(spark):
    values = [0.1, -1e-320, 1.7e308, float("-inf")]
    assert list(
        spark.range(1)
        .selectExpr(*map(double_sql, values), text_sql("it's \\ 100%"))
        .first()
    ) == [
        *values,
        "it's \\ 100%",
    ]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    published_df = publish_version(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        publish_version(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
            str(tmp_path),
        )
    assert BatchTable(spark, str(tmp_path), published_df.schema).latest().count() == 3


def test_keyed_table_upserts_deletes_and_reads_across_compactions(spark, tmp_path):
    def make_df(*rows):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS rows(key, value)"
        )

    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], max_segments=2
    )
    table.upsert(0, make_df((1, 10), (2, 20)))
    table.upsert(1, make_df((2, 21), (3, 30)), replacing=table.read(0))
    table.upsert(1, make_df((9, 99)))
    table.upsert(2, make_df((3, 31)))
    assert_same_rows(table.read(0), [(1, 10), (2, 20)])
    assert_same_rows(table.read(), [(2, 21), (3, 31)])
    assert not any(
        "changes/batch-00000000" in path for path in table.read().inputFiles()
    )


def test_keyed_table_prunes_partitions_on_lookup_and_compacts_history(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, value bigint",
        ["key"],
        "key div 10",
        max_segments=2,
    )
    table.upsert(0, spark.range(30).selectExpr("id AS key", "0 AS value"))
    for batch_id in range(1, 6):
        table.upsert(
            batch_id, spark.range(1).selectExpr("12L AS key", f"{batch_id} AS value")
        )
    matched_df = table.read(matching=spark.range(11, 13).toDF("key"))
    assert_same_rows(matched_df, [(11, 0), (12, 5)])
    assert [file.split("/")[-2] for file in matched_df.inputFiles()] == ["part=1"] * 2
    assert len(list(tmp_path.rglob("part=1"))) == 4
    assert_same_rows(table.changed_keys(5), [(12,)])
    assert (
        KeyedTable(
            spark, str(tmp_path), "key bigint, value bigint", ["key"], "key div 10"
        )
        .read()
        .count()
        == 30
    )


def test_declared_split_key_without_points_writes_empty_partition(
    spark, archive, tmp_path
):
    split_by_class(spark, archive.dir, tmp_path)
    assert (
        spark.read.parquet(str(tmp_path / "points" / "split_key=bridge")).count() == 0
    )


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key", "id % 7 AS weight"
    )


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    facts_df = spark.range(600).selectExpr("id div 2 AS key", "id AS fact")
    assert find_hot_keys(skewed, ["key"]).filter("key = 0").first()["_salts"] > 50
    assert_same_rows(
        skew_safe_join(skewed, facts_df, "key", how),
        skewed.join(facts_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("low_limits")
def test_hot_keys_are_bounded_by_row_fraction_without_truncation(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("pointframe.operators.skew.MAX_SALTED_KEYS", 10)
    assert [row.key for row in find_hot_keys(skewed, ["key"]).collect()] == [0]
    assert find_hot_keys(skewed, ["weight"]).count() == 7


def test_spanning_edges_reduces_cliques_to_stars(spark):
    edges_df = spark.range(200 * 200, numPartitions=1).selectExpr(
        "id div 200 AS a", "id % 200 AS b"
    )
    assert_same_rows(
        spanning_edges(edges_df.filter("a % 2 = b % 2")),
        [(node, node % 2) for node in range(2, 200)],
    )


def test_sort_rank_matches_window_functions(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        row_number().over(window.orderBy("weight", "id")) - 1,
        count("*").over(window),
    )
    assert_same_rows(
        with_sort_rank(skewed, ["key"], ["weight", "id"], "rank"), expected_df.collect()
    )


@pytest.mark.usefixtures("low_limits")
def test_octree_levels_match_sql_under_skew(spark, archive):
    assert_same_rows(
        octree_levels(spark, archive.dir),
        archive.query(load_equivalent_sql(octree_levels))[1],
    )


def test_with_detail_level_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(
        "pointframe.operators.layout.LEVELLED_POINTS_PER_TASK", 500, raising=False
    )
    key_exprs = ["1 AS survey_id", "1 AS source_id", "id AS point_index"]
    levels_df = with_detail_level(
        spark.range(12_000).selectExpr(*key_exprs, "id * 8D AS x", "0D AS y", "0D AS z")
    )
    partition_sizes = [
        row["count"]
        for row in levels_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 1000


def test_write_clustered_writes_bounded_contiguous_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pointframe.sources.outputs.SORTED_ROWS_PER_TASK", 500, raising=False
    )
    written_df = write_clustered(spark.range(12_000), str(tmp_path / "table"), ["id"])
    file_stats = (
        written_df.groupBy("_metadata.file_name")
        .agg(F.min("id"), F.max("id"), count("*"))
        .collect()
    )
    assert sum(row_count for *_, row_count in file_stats) == 12_000
    assert all(
        max_id - min_id + 1 == row_count < 1000
        for _, min_id, max_id, row_count in file_stats
    )


@pytest.mark.usefixtures("low_limits")
def test_path_and_cycle_resolve_without_spatial_locality(spark):
    rng = np.random.default_rng(0)
    path, cycle = (nodes.tolist() for nodes in np.split(rng.permutation(60), 2))
    edges = [*zip(path[1:], path), *zip([*cycle[1:], cycle[0]], cycle)]
    rows = [(a, b, 1, 1, 0.0, rng.random()) for a, b in edges]
    edges_df = spark.createDataFrame(
        rows, "a bigint, b bigint, steps bigint, survey_id bigint, x double, y double"
    )
    assert_same_rows(
        connected_components(edges_df),
        [(node, min(nodes)) for nodes in (path, cycle) for node in nodes],
    )
    positions = {
        row.a: (row.b, row.steps) for row in path_positions(edges_df).collect()
    }
    assert [positions.get(node) for node in path] == [
        None,
        *((path[0], step) for step in range(1, 30)),
    ]
    start = positions[cycle[0]][0]
    assert [positions[node] for node in np.roll(cycle, -cycle.index(start))] == [
        (start, step) for step in range(30)
    ]
