"""Tests for catalog search, pagination and persisted watcher state."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from attrlens import schemas
from attrlens.operators import catalog, search
from attrlens.operators.search import Search
from attrlens.plans import watch
from attrlens.queries import search as search_queries
from attrlens.sources.tables import Tables
from tests.comparison import collect_by_key
from tests.faults import SimulatedCrash, stopping_before
from tests.made_up import timestamp_at


@pytest.fixture(scope="module")
def three_images(spark):
    rows = [
        ("old", timestamp_at(0), 1, "a", 1, 0, 0, 2, 0),
        ("old", timestamp_at(0), 2, "b", 0, 0, 1, 1, 3),
    ]
    rows += [
        ("new", timestamp_at(1), 1, "a", 0, 1, 0, 0, 4),
        ("new", timestamp_at(1), 2, "c", 1, 1, None, 9, 2),
    ]
    return catalog.build_catalog(spark.createDataFrame(rows, schemas.PREDICTION_ROWS))


@pytest.mark.parametrize(
    ("request_", "expected"),
    [
        (Search(), "bac"),
        (Search(hair_color="any", hair_length=""), "bac"),
        (Search(beard="TRUE"), "c"),
        (Search(beard="any"), "ba"),
        (Search(glasses="false"), "a"),
        (Search(hair_color="Red"), ""),
        (Search(limit=" +1", offset="1"), "a"),
        (Search(limit="1", offset="x"), "bac"),
        (Search(limit="0"), ""),
        (Search(limit="9" * 18, offset="1"), "ac"),
        (Search(offset="5000000000"), ""),
    ],
)
def test_search_filters_and_paginates_latest_records(three_images, request_, expected):
    page = search.get_result_page(three_images, request_).collect()
    assert [(row.result_no, row.id) for row in page] == list(
        enumerate(expected, start=1)
    )


def test_pages_are_contiguous_from_offset_and_after_rescore(spark, small_tables):
    predictions_df = Tables(spark, small_tables)["prediction_rows"]
    request = Search(offset="40")
    expected = [
        row.id
        for row in search.get_page_from_predictions(
            predictions_df, Search(offset="60")
        ).collect()
    ]
    assert [
        row.id
        for row in search_queries.search_next_page(
            spark, small_tables, request
        ).collect()
    ] == expected

    last_seen = search.get_page_from_predictions(predictions_df, request).collect()[-1]
    rescored_df = predictions_df.filter(col("image_name") == last_seen.id).withColumn(
        "modified_at", lit(timestamp_at(10**7))
    )
    page_df = search.get_result_page(
        catalog.build_catalog(predictions_df.union(rescored_df)),
        replace(request, after=last_seen.cursor),
    )
    assert len(expected) == 20 and [row.id for row in page_df.collect()] == expected
    assert search_queries.search_next_page(
        spark, small_tables, Search(offset="900000")
    ).isEmpty()


def test_rejects_negative_offset(three_images):
    with pytest.raises(ValueError, match="negative"):
        search.get_result_page(three_images, Search(offset="-1"))


def test_compares_polls_with_stored_count_across_runs_and_crashes(spark, workspace):
    rows = [
        (poll_id, "data", timestamp_at(poll_id), count)
        for poll_id, count in enumerate([5, 5, 8, None, 6, 7])
    ]
    polls_df = spark.createDataFrame(rows, schemas.FOLDER_POLLS)
    watch.seed_counts(workspace, {"data": 0})
    with stopping_before("retraining_requests"), pytest.raises(SimulatedCrash):
        watch.request_retraining(workspace, polls_df.filter("poll_id < 3"))
    watch.request_retraining(workspace, polls_df.filter("poll_id >= 3"))
    assert watch.request_retraining(workspace, polls_df).isEmpty()
    actions = [
        (row.action, row.new_files)
        for row in sorted(workspace.poll_decisions.read().collect())
    ]
    assert actions == [
        ("retrain", 5),
        ("stable", 0),
        ("retrain", 3),
        ("lower", 0),
        ("retrain", 1),
    ]
    assert set(collect_by_key(workspace.retraining_requests.read())) == {0, 2, 5}
