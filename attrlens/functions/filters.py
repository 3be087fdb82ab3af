"""Parse the gallery's search parameters.

A *combination* is one value for each of the five facets, encoded as an ID from 0 to 647. Each catalog row also
has a combination, with nulls mapped to `any`. A row matches its own combination and every one obtained by
replacing some of its values with the `any` wildcard.
"""

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at, when

from attrlens.functions.records import nested_literal
from attrlens.heads import CATALOG_FLAGS, HAIR_COLORS, HAIR_LENGTHS

ANY = "any"
PAGE_SIZE = 20
PAGE_NUMBER_PATTERN = " *[+-]?[0-9]{1,18} *"
FACETS = {
    **{flag: (ANY, "true", "false") for flag in CATALOG_FLAGS},
    "hair_length": (ANY, *HAIR_LENGTHS),
    "hair_color": (ANY, *HAIR_COLORS),
}
COMBINATION_IDS = {
    choices: combination_id
    for combination_id, choices in enumerate(product(*FACETS.values()))
}


def effective_filter(facet: str, raw_value: Column) -> Column:
    """Normalize a filter parameter. For flags, any non-null value other than `true` means false, even `any`."""
    if facet in CATALOG_FLAGS:
        return coalesce(raw_value.rlike(r"(?i)^true\z").cast("string"), lit(ANY))
    return when(raw_value != "", raw_value).otherwise(ANY)


def has_filter() -> Column:
    """Check whether a logged request has a non-empty filter, counting `any` and invalid values."""
    return reduce(or_, (col(facet) != "" for facet in FACETS)).eqNullSafe(True)


def page_bounds() -> dict[str, Column]:
    """Parse a logged request's limit and offset. If either is invalid, both fall back to their defaults."""
    limit = coalesce("limit_text", lit(str(PAGE_SIZE)))
    offset = coalesce("offset_text", lit("0"))
    is_valid = limit.rlike(rf"^{PAGE_NUMBER_PATTERN}\z") & offset.rlike(
        rf"^{PAGE_NUMBER_PATTERN}\z"
    )
    return {
        "page_limit": when(is_valid, limit.try_cast("bigint")).otherwise(PAGE_SIZE),
        "page_offset": when(is_valid, offset.try_cast("bigint")).otherwise(0),
    }


def requested_combination_id() -> Column:
    """Return a logged request's combination ID, or -1 if it filters on an unknown facet value."""
    return coalesce(
        _encode_combination(
            {facet: effective_filter(facet, col(facet)) for facet in FACETS}
        ),
        lit(-1),
    )


def row_combination_id() -> Column:
    """Return the ID of the most specific combination that a decoded catalog row matches."""
    return _encode_combination(
        {facet: coalesce(col(facet).cast("string"), lit(ANY)) for facet in FACETS}
    )


def matching_combination_ids(combination_col: str) -> Column:
    """Return the IDs of all combinations (up to 32) that match a row, given the row's own combination ID."""
    matching_ids = [
        sorted(
            {
                COMBINATION_IDS[generalized]
                for generalized in product(*((choice, ANY) for choice in choices))
            }
        )
        for choices in COMBINATION_IDS
    ]
    return nested_literal(matching_ids, "array<array<int>>")[col(combination_col)]


def decode_combination(combination_col: str) -> list[Column]:
    """Decode a combination ID into its five filter values."""
    columns, stride = [], len(COMBINATION_IDS)
    for facet, choices in FACETS.items():
        stride //= len(choices)
        columns.append(
            lit(list(choices))[
                expr(f"int({combination_col} div {stride} % {len(choices)})")
            ].alias(facet)
        )
    return columns


def _encode_combination(facet_values: dict[str, Column]) -> Column:
    combination_id = lit(0)
    for facet, choices in FACETS.items():
        index_by_choice = nested_literal(
            {choice: index for index, choice in enumerate(choices)}, "map<string,int>"
        )
        combination_id = combination_id * len(choices) + try_element_at(
            index_by_choice, facet_values[facet]
        )
    return combination_id
