"""Scalability tests for large, skewed tables: range partitioning, salting, pruning and shuffle avoidance."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from attrlens import schemas
from attrlens.operators import (
    ordering,
    partitioning,
    pictures,
    prediction_files,
    selection,
)
from attrlens.operators.batches import filter_image_files
from attrlens.operators.catalog import build_catalog
from attrlens.operators.search import Search, get_page_from_predictions, get_result_page
from attrlens.plans import publish
from attrlens.queries import pictures as picture_queries
from attrlens.queries import watching
from attrlens.sources.tables import Tables
from tests import made_up
from tests.comparison import assert_same_rows
from tests.plans import session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(30_000).selectExpr(
        "id", key_expr, "hash(id) AS position", "id % 7 - 3 AS amount"
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row[1]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_and_running_totals_match_global_window(skewed):
    order_cols = ["position", "id"]
    global_window = Window.orderBy("position", "id")
    numbered_df = ordering.number_rows(skewed, order_cols, "number")
    assert_same_rows(
        numbered_df,
        skewed.withColumn("number", count("*").over(global_window)).toArrow(),
    )
    totals_df = ordering.with_running_totals(skewed, order_cols, total="amount")
    assert_same_rows(
        totals_df,
        skewed.withColumn("total", F.sum("amount").over(global_window)).toArrow(),
    )
    assert max_partition_fraction(numbered_df) < 0.2


def test_detects_only_skewed_keys_as_hot(skewed):
    assert {
        row.key
        for row in skewed.filter(partitioning.detect_hot_keys(skewed, "key")).collect()
    } == {0, None}
    assert partitioning.detect_hot_keys(skewed, "id") is None


def test_preceding_max_with_hot_keys_matches_standard_window(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_hot_key = partitioning.detect_hot_keys(skewed, "key")
    result_df = ordering.with_preceding_max(
        skewed, "key", ["position", "id"], col("id"), "greatest", is_hot_key
    )
    assert_same_rows(
        result_df.select(*skewed.columns, "greatest"),
        skewed.withColumn("greatest", F.max("id").over(preceding_window)).toArrow(),
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    lookup_df = (
        spark.range(500).selectExpr("id AS key", "id * 2 AS doubled").hint("merge")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = partitioning.salted_lookup_join(
            skewed,
            lookup_df,
            ["key"],
            "id",
            partitioning.detect_hot_keys(skewed, "key"),
        )
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left").toArrow())
        assert max_partition_fraction(joined_df) < 0.25


def test_table_read_uses_skew_join_to_drop_superseded_rows(
    spark, workspace, skewed, plan_of
):
    table = workspace.table("rows", "id bigint, key bigint", key=("key",), start=skewed)
    table.put(skewed.filter("key = 1"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        df = table.read()
        assert len(df.collect()) == 30_000
        assert "skew=true" in plan_of(df)


@pytest.mark.parametrize(
    ("n_keys", "strategy"),
    [(3, "Filter"), (300, "BroadcastHashJoin"), (900, "SortMergeJoin")],
)
def test_key_filter_strategy_depends_on_key_set_size(
    spark, skewed, plan_of, monkeypatch, n_keys, strategy
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_BYTES", 30_000)
    df = skewed.selectExpr("string(key) AS key")
    keys_df = spark.range(n_keys).selectExpr("string(id) AS key")
    expected = skewed.filter(f"key < {n_keys}").count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = selection.filter_by_group_keys(df, keys_df)
        assert strategy in plan_of(filtered_df) and filtered_df.count() == expected
    assert selection.prefilter_by_keys(df, keys_df).count() == expected


def test_refresh_scans_file_text_once(spark, workspace, small_tables, written_plans):
    publish.refresh_catalog(
        workspace, Tables(spark, small_tables).location("prediction_files")
    )
    assert len(re.findall(r"ReadSchema: .*file_text", "".join(written_plans))) == 1


def test_scan_with_enough_partitions_is_not_shuffled(spark, plan_of):
    assert "Exchange" not in plan_of(
        partitioning.ensure_scan_parallelism(spark.range(100, numPartitions=24))
    )
    assert (
        partitioning.ensure_scan_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == 8
    )


def test_large_file_rows_are_distributed_across_partitions(spark):
    text = "barbe,image_name\n" + "".join(
        f"1,s8_{line_no:07}.png\n" for line_no in range(1, 80_000)
    )
    files_df = spark.createDataFrame(
        [("predictions_s8.csv", made_up.timestamp_at(0), text)],
        schemas.PREDICTION_FILES,
    )
    parsed_df = prediction_files.prediction_rows(files_df)
    assert (
        parsed_df.filter(
            "image_name = format_string('s8_%07d.png', line_no) AND barbe = 1"
        ).count()
        == 79_999
    )
    assert max_partition_fraction(parsed_df) < 0.2


@pytest.mark.parametrize(
    "query",
    [
        picture_queries.pending_images,
        picture_queries.batch_progress,
        watching.late_image_arrivals,
    ],
)
def test_metadata_queries_prune_file_bytes_column(spark, small_tables, plan_of, query):
    assert "file_bytes" not in plan_of(query(spark, small_tables))


def test_catalog_uses_partial_aggregation_and_paginates_without_global_sort(
    spark, small_tables, plan_of
):
    plan = plan_of(
        get_result_page(
            build_catalog(Tables(spark, small_tables)["prediction_rows"]), Search()
        )
    )
    assert (
        "partial_max" in plan
        and "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
    )


def test_early_page_builds_catalog_only_if_leading_rows_are_superseded(
    spark, small_tables, plan_of
):
    original_df = Tables(spark, small_tables)["prediction_rows"]
    rescored_df = original_df.withColumn(
        "modified_at", expr("modified_at + INTERVAL 99 DAYS")
    )
    for predictions_df, builds_catalog in (
        (original_df, False),
        (original_df.union(rescored_df), True),
    ):
        page_df = get_page_from_predictions(predictions_df, Search(offset="40"))
        assert ("partial_max" in plan_of(page_df)) == builds_catalog
        assert_same_rows(
            page_df,
            get_result_page(
                build_catalog(predictions_df), Search(offset="40")
            ).toArrow(),
        )


def test_flushing_large_outputs_preserves_row_alignment(spark, monkeypatch):
    monkeypatch.setattr(pictures, "_FLUSH_BYTES", 30_000)
    files = [
        (shade, made_up.make_rectangle_image((shade, 0, 0))) for shade in range(10)
    ]
    normalized_df = pictures.normalize(
        spark.createDataFrame(files, "shade int, file_bytes binary").coalesce(1)
    )
    assert [(row.shade, row.mean_red) for row in normalized_df.collect()] == [
        (shade, shade) for shade in range(10)
    ]
