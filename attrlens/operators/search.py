"""Catalog search: fetch a single page, paginate all matches, or answer a whole request log in bulk."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    md5,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    when,
)

from attrlens.functions import filters
from attrlens.functions.filters import ANY, FACETS, PAGE_SIZE
from attrlens.functions.records import nested_literal, make_struct
from attrlens.heads import CATALOG_FLAGS
from attrlens.operators.catalog import CATALOG_ORDER, build_catalog, decoded
from attrlens.operators.ordering import (
    MAX_TOP_K_ROWS,
    paginate_rows,
    sorts_after,
    number_rows,
    with_running_totals,
)
from attrlens.operators.partitioning import detect_hot_keys, salted_lookup_join
from attrlens.operators.selection import adaptive_join
from attrlens.session import checkpoint_df, run_concurrently

_PAGE_KEY = ["combination", "page_limit", "page_offset"]
# Bin size for the range join on result positions: ranges are equi-joined on the bins they overlap.
INITIAL_SCAN_SIZE = 4096
# Block k of the catalog ends at row (BLOCK_GROWTH * (k + 1))^2. The first blocks, which serve most pages, are
# small, and both the number and the size of blocks grow only with the square root of the catalog size.
BLOCK_GROWTH = 16


@dataclass(frozen=True)
class Search:
    """A search request as sent by the gallery. Every parameter is a string, or None if absent.

    `after` is the `cursor` of the last row seen and overrides the offset (keyset pagination). Its cost is independent
    of page depth, and it stays valid when rows are inserted, deleted or rescored, including the cursor row itself.
    """

    beard: str | None = None
    mustache: str | None = None
    glasses: str | None = None
    hair_color: str | None = None
    hair_length: str | None = None
    limit: str | None = None
    offset: str | None = None
    after: str | None = None

    def page_bounds(self) -> tuple[int, int]:
        """Return (limit, offset). Both use their defaults if either is malformed; negative values raise ValueError."""
        raw_values = str(PAGE_SIZE) if self.limit is None else self.limit, (
            "0" if self.offset is None else self.offset
        )
        if not all(
            re.fullmatch(filters.PAGE_NUMBER_PATTERN, value) for value in raw_values
        ):
            return PAGE_SIZE, 0
        limit, offset = map(int, raw_values)
        if limit < 0 or offset < 0:
            raise ValueError("limit and offset must not be negative")
        return limit, offset if self.after is None else 0

    def last_seen(self) -> tuple[int, str, int, str] | None:
        """Parse the cursor into a catalog sort key, with its timestamp in microseconds."""
        if self.after is None:
            return None
        micros, file_name, line_no, image_name = json.loads(self.after)
        return int(micros), file_name, int(line_no), image_name


def filter_catalog(catalog: DataFrame, request: Search) -> DataFrame:
    """Return the decoded catalog rows that match all filters. A null matches only if its facet is unfiltered."""
    df = decoded(catalog)
    for facet in FACETS:
        if (raw_value := getattr(request, facet)) is not None:
            filter_value = filters.effective_filter(facet, lit(raw_value))
            df = df.filter(
                (filter_value == ANY) | (col(facet).cast("string") == filter_value)
            )
    if cursor_key := request.last_seen():
        df = df.filter(
            sorts_after(
                CATALOG_ORDER, (timestamp_micros(lit(cursor_key[0])), *cursor_key[1:])
            )
        )
    return df


def get_result_page(catalog: DataFrame, request: Search) -> DataFrame:
    """Return the requested page in catalog order, numbered from 1. Each row's `cursor` encodes its sort key."""
    page = paginate_rows(
        filter_catalog(catalog, request),
        CATALOG_ORDER,
        "result_no",
        *request.page_bounds(),
    )
    cursor = expr(
        "to_json(array(string(unix_micros(modified_at)), file_name, string(line_no), image_name))"
    )
    output_cols = (
        col("image_name").alias("id"),
        "result_no",
        _image_url().alias("image_url"),
        *FACETS,
    )
    return page.select(*output_cols, cursor.alias("cursor"))


def get_page_from_prefixes(prefixes: Iterable[DataFrame], request: Search) -> DataFrame:
    """Scan increasingly long catalog prefixes and return the page from the first that fills it, or from the last."""
    required_rows = sum(request.page_bounds())
    for prefix in prefixes:
        if filter_catalog(prefix, request).count() >= required_rows:
            break
    return get_result_page(prefix, request)


def skip_to_offset(
    file_counts: DataFrame, request: Search
) -> tuple[tuple | None, Search]:
    """Return the sort key of the last file starting at or before the offset, and the request rebased to that file.

    `file_counts` holds the per-file row counts of a stored catalog. The key is None if the page starts before any
    file with a match.
    """
    sort_cols, (limit, offset) = (*CATALOG_ORDER, "is_change"), request.page_bounds()
    match_counts = (
        filter_catalog(file_counts, request)
        .groupBy(*sort_cols)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    files = with_running_totals(match_counts, sort_cols, total="n_rows").filter(
        "NOT is_change"
    )
    file_starts = files.selectExpr(
        "unix_micros(modified_at) AS micros",
        *CATALOG_ORDER[1:],
        "total - n_rows AS n_before",
    )
    if not (
        start := file_starts.filter(col("n_before") <= offset)
        .orderBy(*map(desc, file_starts.columns))
        .first()
    ):
        return None, request
    return start[:-1], replace(
        request, limit=str(limit), offset=str(offset - start.n_before)
    )


def get_page_from_predictions(predictions: DataFrame, request: Search) -> DataFrame:
    """Return a result page directly from predictions, avoiding a full catalog build where possible.

    An early page falls within the earliest matching rows that have not been superseded. Two scans find these without
    shuffling the table. The full catalog is built only if too few of them remain.
    """
    required_rows = sum(request.page_bounds())
    if required_rows < MAX_TOP_K_ROWS:
        matches = filter_catalog(
            predictions.filter("image_name IS NOT NULL"), request
        ).select(*CATALOG_ORDER)
        earliest_matches = broadcast(
            checkpoint_df(matches.orderBy(*CATALOG_ORDER).limit(MAX_TOP_K_ROWS))
        )
        latest_records = build_catalog(
            predictions.join(earliest_matches, "image_name", "left_semi")
        )
        current_matches = checkpoint_df(
            latest_records.join(earliest_matches, list(CATALOG_ORDER), "left_semi")
        )
        if len(current_matches.take(required_rows)) == required_rows:
            return get_result_page(current_matches, request)
    return get_result_page(build_catalog(predictions), request)


def paginate_matches(
    catalog: DataFrame, request: Search, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign every match to a page, ignoring the request's own limit and offset."""
    numbered_df = number_rows(
        filter_catalog(catalog, request).select(*CATALOG_ORDER),
        CATALOG_ORDER,
        "number",
        total="total",
    )
    return numbered_df.selectExpr(
        "image_name",
        f"(number - 1) div {page_size} * {page_size} AS page_offset",
        f"int((number - 1) % {page_size} + 1) AS place_on_page",
        f"(number - 1) div {page_size} = (total - 1) div {page_size} AS last_page",
    )


def build_result_documents(catalog: DataFrame) -> DataFrame:
    """Convert catalog rows to the nested document schema that the gallery reads."""
    result = struct(
        *CATALOG_FLAGS,
        col("hair_length").alias("hairLength"),
        col("hair_color").alias("hairColor"),
    )
    return decoded(catalog).select(
        col("image_name").alias("id"),
        _image_url().alias("imageUrl"),
        array(make_struct(result=result)).alias("processeds"),
    )


def join_raw_files(results: DataFrame, files: DataFrame) -> DataFrame:
    """Inner-join results to their raw file bytes, without shuffling the bytes of unmatched files."""
    file_contents = files.filter(col("file_bytes").isNotNull()).select(
        col("file_path").alias("image_name"), "file_bytes"
    )
    matched_df = adaptive_join(file_contents, results, "image_name")
    return matched_df.withColumns(
        {"n_bytes": length("file_bytes").cast("bigint"), "file_md5": md5("file_bytes")}
    )


def compute_facet_counts(catalog: DataFrame) -> DataFrame:
    """Count matches for all 648 filter combinations, pre-aggregating by each row's combination before exploding."""
    exact_counts = (
        decoded(catalog).groupBy(filters.row_combination_id().alias("own")).count()
    )
    exploded_counts = exact_counts.select(
        explode(filters.matching_combination_ids("own")).alias("combination"), "count"
    )
    zero_counts = catalog.sparkSession.range(
        len(filters.COMBINATION_IDS), numPartitions=1
    ).select("id", lit(0))
    counts = (
        exploded_counts.union(zero_counts)
        .groupBy("combination")
        .agg(F.sum("count").alias("n_images"))
    )
    return counts.select(*filters.decode_combination("combination"), "n_images")


def answer_requests(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the match count and the page of image names for each distinct request.

    Requests are never joined to catalog rows. Each distinct page is computed once: per-block match counts identify
    the catalog blocks that contain it, and the page is sliced from those blocks' arrays of image names.
    """
    parsed_requests, block_rows = run_concurrently(
        catalog.sparkSession,
        partial(_get_requested_pages, requests),
        partial(_assign_blocks, catalog),
    )
    block_ranges = checkpoint_df(_compute_block_ranges(block_rows))
    totals = dict(block_ranges.groupBy("combination").max("stop").collect())
    n_matches = nested_literal(
        [
            totals.get(combination_id, 0)
            for combination_id in filters.COMBINATION_IDS.values()
        ],
        "array<bigint>",
    )
    parsed_requests = parsed_requests.withColumn(
        "n_matches", coalesce(get(n_matches, "combination"), lit(0))
    )

    is_valid = expr("page_limit >= 0 AND page_offset >= 0")
    pages = parsed_requests.selectExpr(
        *_PAGE_KEY,
        "page_offset AS start",
        "least(page_offset + page_limit, n_matches) AS stop",
    )
    slices = checkpoint_df(
        _compute_page_slices(
            pages.filter(is_valid).filter("start < stop").distinct(), block_ranges
        )
    )
    block_names = _collect_block_names(
        block_rows, slices.select("combination", "block").distinct()
    )
    page_parts = slices.join(block_names, ["combination", "block"]).withColumn(
        "names", F.slice("names", "first", "size")
    )
    sorted_parts = sort_array(collect_list(struct("block", "names")))
    page_results = page_parts.groupBy(*_PAGE_KEY).agg(
        flatten(sorted_parts["names"]).alias("image_names")
    )

    responses = salted_lookup_join(
        parsed_requests,
        page_results,
        _PAGE_KEY,
        "request_id",
        detect_hot_keys(parsed_requests, *_PAGE_KEY),
    )
    image_names = when(is_valid, coalesce("image_names", array())).alias("image_names")
    return responses.select(
        "request_id", "page_limit", "page_offset", "n_matches", image_names
    )


def _get_requested_pages(requests: DataFrame) -> DataFrame:
    bounds = (bound.alias(name) for name, bound in filters.page_bounds().items())
    parsed_requests = requests.select(
        "request_id", filters.requested_combination_id().alias("combination"), *bounds
    )
    return checkpoint_df(parsed_requests.distinct())


def _assign_blocks(catalog: DataFrame) -> DataFrame:
    df = decoded(catalog).select(
        *CATALOG_ORDER, filters.row_combination_id().alias("own")
    )
    return number_rows(df, CATALOG_ORDER, "number").withColumn(
        "block", (sqrt("number") / BLOCK_GROWTH).cast("int")
    )


def _compute_block_ranges(block_rows: DataFrame) -> DataFrame:
    """Return the [start, stop) range of result positions that each block covers for each filter combination."""
    exact_counts = block_rows.groupBy("block", "own").count()
    exploded_counts = exact_counts.select(
        "block",
        "count",
        explode(filters.matching_combination_ids("own")).alias("combination"),
    )
    sizes = exploded_counts.groupBy("combination", "block").agg(
        F.sum("count").alias("size")
    )
    stop = F.sum("size").over(Window.partitionBy("combination").orderBy("block"))
    return sizes.select(
        "combination", "block", (stop - col("size")).alias("start"), stop.alias("stop")
    )


def _compute_page_slices(pages: DataFrame, block_ranges: DataFrame) -> DataFrame:
    """For each overlapping page and block, return the slice's 1-based `first` index in the block and its `size`."""
    bins = expr(
        f"explode(sequence(start div {INITIAL_SCAN_SIZE}, (stop - 1) div {INITIAL_SCAN_SIZE}))"
    )
    blocks = block_ranges.withColumn("stretch", bins).withColumnsRenamed(
        {"start": "block_start", "stop": "block_stop"}
    )
    overlaps = pages.withColumn("stretch", bins).join(
        blocks, ["combination", "stretch"]
    )
    overlaps = overlaps.withColumns(
        {"start": greatest("start", "block_start"), "stop": least("stop", "block_stop")}
    )
    # A page and a block may join on several bins. Deduplicate by keeping the bin where their overlap starts.
    return overlaps.filter(
        f"start < stop AND start div {INITIAL_SCAN_SIZE} = stretch"
    ).selectExpr(
        *_PAGE_KEY,
        "block",
        "int(start - block_start + 1) AS first",
        "int(stop - start) AS size",
    )


def _collect_block_names(
    block_rows: DataFrame, requested_blocks: DataFrame
) -> DataFrame:
    """Collect the matching image `names`, in catalog order, for each requested combination and block."""
    candidates = block_rows.join(
        requested_blocks.select("block").distinct(), "block", "left_semi"
    )
    candidates = candidates.withColumn(
        "combination", explode(filters.matching_combination_ids("own"))
    )
    sorted_images = sort_array(collect_list(struct("number", "image_name")))
    matches = candidates.join(requested_blocks, ["combination", "block"], "left_semi")
    return matches.groupBy("combination", "block").agg(
        sorted_images["image_name"].alias("names")
    )


def _image_url() -> Column:
    return concat(lit("/images/"), "image_name")
