"""Catalog search queries and search log analytics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from attrlens.functions.filters import FACETS
from attrlens.heads import CATALOG_FLAGS
from attrlens.operators import search, search_log
from attrlens.operators.catalog import build_catalog
from attrlens.operators.search import Search
from attrlens.plans import publish
from attrlens.queries import shared_sql as sql
from attrlens.sources.tables import Tables
from attrlens.sources.workspace import Workspace
from attrlens.streaming import monitors

BEARD_AND_SHORT_HAIR = Search(beard="true", glasses="false", hair_length="short")
WITH_MUSTACHE = Search(mustache="true")
WITH_GLASSES = Search(glasses="true")
_FACET_NAMES_SQL = ", ".join(FACETS)


def _load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_catalog(Tables(spark, tables_dir)["prediction_rows"])


def search_images(
    spark: SparkSession, tables_dir: str, request: Search = BEARD_AND_SHORT_HAIR
) -> DataFrame:
    """Return one page of images whose latest prediction matches the request (default: beard, no glasses, short hair)."""
    return search.get_page_from_predictions(
        Tables(spark, tables_dir)["prediction_rows"], request
    ).drop("cursor")


_PAGE_SQL_TEMPLATE = f"""WITH {sql.catalog()}
SELECT image_name AS id, row_number() OVER (ORDER BY catalog_no) - {{offset}} AS result_no,
       '/images/' || image_name AS image_url, {_FACET_NAMES_SQL}
FROM catalog WHERE beard AND NOT glasses AND hair_length = 'short' QUALIFY result_no BETWEEN 1 AND 20"""

FIRST_PAGE_SQL = _PAGE_SQL_TEMPLATE.format(offset=0)


def search_next_page(
    spark: SparkSession, tables_dir: str, request: Search = BEARD_AND_SHORT_HAIR
) -> DataFrame:
    """Write the sorted catalog, then fetch the next page of a search using the cursor of the current page's last row."""
    workspace = Workspace.scratch(spark)
    workspace.catalog.replace(_load_catalog(spark, tables_dir))
    page_df = publish.search_catalog(workspace, request)
    if cursor := page_df.selectExpr("max_by(cursor, result_no)").first()[0]:
        page_df = publish.search_catalog(workspace, replace(request, after=cursor))
    return page_df.drop("cursor")


SECOND_PAGE_SQL = _PAGE_SQL_TEMPLATE.format(offset=20)


def paginate_search_results(
    spark: SparkSession, tables_dir: str, request: Search = WITH_MUSTACHE
) -> DataFrame:
    """Paginate all results of a search using the gallery's page size of 20."""
    return search.paginate_matches(_load_catalog(spark, tables_dir), request)


ALL_PAGES_SQL = f"""WITH {sql.catalog()}
SELECT image_name, place // 20 * 20 AS page_offset, (place % 20 + 1)::INTEGER AS place_on_page,
       place // 20 = max(place) OVER () // 20 AS last_page
FROM (SELECT image_name, row_number() OVER (ORDER BY catalog_no) - 1 AS place FROM catalog WHERE mustache)"""


def answer_logged_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every logged search request against the current catalog in one job."""
    return search.answer_requests(
        _load_catalog(spark, tables_dir), Tables(spark, tables_dir)["search_requests"]
    )


_FACET_MATCH_CONDITION = " AND ".join(
    f"wanted.{facet} IN ('any', catalog.{facet}::VARCHAR)" for facet in FACETS
)
_REQUESTS_CTE = f"""requests AS (
    SELECT DISTINCT request_id,
           {", ".join(f"coalesce((lower({flag}) = 'true')::VARCHAR, 'any') AS {flag}" for flag in CATALOG_FLAGS)},
           coalesce(nullif(hair_color, ''), 'any') AS hair_color,
           coalesce(nullif(hair_length, ''), 'any') AS hair_length,
           coalesce(limit_text, '20') AS limit_text, coalesce(offset_text, '0') AS offset_text
    FROM search_requests)"""

LOGGED_SEARCH_RESULTS_SQL = f"""WITH {sql.catalog()}, {_REQUESTS_CTE},
results AS (
    SELECT wanted.*, image_name, row_number() OVER (PARTITION BY wanted ORDER BY catalog_no) AS place
    FROM (SELECT DISTINCT {_FACET_NAMES_SQL} FROM requests) wanted JOIN catalog ON {_FACET_MATCH_CONDITION}),
paged AS (
    SELECT *, regexp_full_match(limit_text, ' *[+-]?[0-9]{{1,18}} *')
              AND regexp_full_match(offset_text, ' *[+-]?[0-9]{{1,18}} *') AS readable,
           CASE WHEN readable THEN limit_text::BIGINT ELSE 20 END AS page_limit,
           CASE WHEN readable THEN offset_text::BIGINT ELSE 0 END AS page_offset, coalesce(total, 0) AS n_matches
    FROM requests LEFT JOIN (SELECT {_FACET_NAMES_SQL}, count(*) AS total FROM results GROUP BY ALL) USING ({_FACET_NAMES_SQL})),
pages AS (
    SELECT request_id, list(image_name ORDER BY place) AS names
    FROM (SELECT *, unnest(range(page_offset, least(page_offset + page_limit, n_matches))) + 1 AS place
          FROM paged WHERE page_offset >= 0)
    JOIN results USING ({_FACET_NAMES_SQL}, place) GROUP BY request_id)
SELECT request_id, page_limit, page_offset, n_matches,
       CASE WHEN page_limit >= 0 AND page_offset >= 0 THEN coalesce(names, []) END AS image_names
FROM paged LEFT JOIN pages USING (request_id)"""


def search_facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the matching images for all 648 filter combinations that the gallery offers."""
    return search.compute_facet_counts(_load_catalog(spark, tables_dir))


FACET_COUNTS_SQL = f"""WITH {sql.catalog()},
wanted AS (FROM {", ".join(f"(SELECT unnest({list(choices)}) AS {facet})" for facet, choices in FACETS.items())})
SELECT wanted.*, count(image_name) AS n_images FROM wanted LEFT JOIN catalog ON {_FACET_MATCH_CONDITION} GROUP BY ALL"""


def export_result_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole catalog as the nested JSON documents that the gallery reads."""
    return publish.export_documents(
        Workspace.scratch(spark), _load_catalog(spark, tables_dir)
    )


RESULT_DOCUMENTS_SQL = f"""WITH {sql.catalog()}
SELECT image_name AS id, '/images/' || image_name AS "imageUrl",
       [{{'result': {{'beard': beard, 'mustache': mustache, 'glasses': glasses,
                     'hairLength': hair_length, 'hairColor': hair_color}}}}] AS processeds
FROM catalog"""


def attach_raw_images(
    spark: SparkSession, tables_dir: str, request: Search = WITH_GLASSES
) -> DataFrame:
    """Join search results to their raw image files and flag results whose file is missing."""
    results_df = search.filter_catalog(_load_catalog(spark, tables_dir), request)
    return publish.export_pictures(
        Workspace.scratch(spark), results_df, Tables(spark, tables_dir)["raw_images"]
    )


RESULT_LINKS_SQL = f"""WITH {sql.catalog()}
SELECT image_name, file_bytes IS NOT NULL AS file_found, octet_length(file_bytes) AS n_bytes,
       md5(file_bytes) AS file_md5
FROM catalog LEFT JOIN raw_images ON file_path = image_name WHERE glasses"""

_FILTER_USAGE_CTE = f"""uses AS (
    SELECT DISTINCT request_id, {sql.to_utc("requested_at")} AS moment, concat({_FACET_NAMES_SQL}) <> '' AS has_filter
    FROM search_requests)"""


def search_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count filtered and unfiltered searches per day, with running totals."""
    return search_log.daily_counts(Tables(spark, tables_dir)["search_requests"])


DAILY_SEARCHES_SQL = f"""WITH {_FILTER_USAGE_CTE}
SELECT *, (sum(n_requests) OVER (PARTITION BY has_filter ORDER BY request_day))::BIGINT AS running_total
FROM (SELECT moment::DATE AS request_day, has_filter, count(*) AS n_requests FROM uses GROUP BY ALL)"""


def stream_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count filtered and unfiltered searches per hour from the request stream."""
    workspace = Workspace.scratch(spark)
    monitors.count_searches(
        workspace, Tables(spark, tables_dir).stream("search_requests")
    )
    return workspace.hourly_searches.read()


HOURLY_SEARCHES_SQL = f"""WITH {_FILTER_USAGE_CTE}
SELECT date_trunc('hour', moment) AS hour_start, has_filter, count(*) AS n_requests FROM uses GROUP BY ALL"""


def approx_frequent_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the filter combinations that make up at least one percent of searches, as candidates for caching."""
    frequent_df = search_log.find_frequent_combinations(
        Tables(spark, tables_dir)["search_requests"]
    )
    return frequent_df.selectExpr(
        *CATALOG_FLAGS,
        "hair_color",
        "hair_length",
        "n_requests AS approx_requests",
        "n_total",
    )


FREQUENT_SEARCHES_SQL = f"""WITH {_REQUESTS_CTE}
SELECT * FROM (
    SELECT beard, mustache, glasses, hair_color, hair_length, count(*) AS approx_requests,
           (SELECT count(*) FROM requests) AS n_total
    FROM requests GROUP BY beard, mustache, glasses, hair_color, hair_length)
WHERE approx_requests * 100 >= n_total"""
