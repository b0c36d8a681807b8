"""Batch processing of listing and statistics requests without cross joining requests and documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.storage_ids import STORAGE_ID_PATTERN
from moodmill.functions.times import is_full_match, parse_day, utc_day
from moodmill.operators.listing import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from moodmill.operators.numbering import with_position
from moodmill.operators.partitioning import lookup_join, ensure_min_partitions
from moodmill.operators.stats import daily_class_counts, stats_sections
from moodmill.sources.scratch import materialize

# Dates are compared as epoch days. Null timestamps map to a sentinel below every real date, which only
# fully unbounded requests match.
_NO_DAY = -(2**31) + 1
_LAST_DAY = 2**31 - 1

_RANGE = ["first_day", "last_day"]
_SEARCH = ["sentiment", *_RANGE, "page_cursor", "page_size"]


def _day_number(day: Column, default: Column | int) -> Column:
    return F.coalesce(F.unix_date(day), F.lit(default))


def _with_day_range(requests: DataFrame) -> DataFrame:
    """Add ``first_day``, ``last_day`` and ``is_valid``, which is false if a supplied date cannot be parsed."""
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    parsed = requests.fillna("", ["from_date", "to_date"]).withColumns(
        {"first_day": parse_day("from_date"), "last_day": parse_day("to_date")}
    )
    has_valid_dates = "(from_date = '' OR first_day IS NOT NULL) AND (to_date = '' OR last_day IS NOT NULL)"
    return parsed.withColumns(
        {
            "is_valid": F.expr(has_valid_dates),
            "first_day": _day_number(
                first_day,
                F.when(F.col("to_date") == "", _NO_DAY).otherwise(_NO_DAY + 1),
            ),
            "last_day": _day_number(last_day, _LAST_DAY),
        }
    )


def process_stats_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the 'distribution' and 'trend' rows for each statistics request, or a single 'invalid' row.

    Documents are pre-aggregated by day and class. Each distinct date range is then joined to its daily counts,
    so the cost scales with the document count plus the output size rather than their product.
    """
    parsed = _with_day_range(requests.filter("endpoint = 'stats'"))
    counts = materialize(
        daily_class_counts(documents).withColumn(
            "day_no", _day_number(F.col("day").try_cast("date"), _NO_DAY)
        )
    )
    ranges = (
        parsed.filter("is_valid AND first_day <= last_day").select(*_RANGE).distinct()
    )
    # Enumerate short ranges directly. For unbounded or very long ranges, filter the days that have counts.
    days_expr = """if(CAST(last_day AS long) - first_day < size(counted_days),
                 sequence(first_day, last_day),
                 filter(counted_days, day -> day BETWEEN first_day AND last_day))"""
    covered_days = ranges.withColumn(
        "counted_days", counts.agg(F.collect_set("day_no")).scalar()
    ).selectExpr(
        *_RANGE,
        "xxhash64(first_day, last_day) AS range_hash",
        f"explode({days_expr}) AS day_no",
    )
    sections = stats_sections(
        lookup_join(covered_days, counts, ["day_no"], "range_hash"), by=_RANGE
    )
    responses = sections.groupBy(*_RANGE).agg(
        F.expr("collect_list(struct(section, item, n_docs)) AS answer")
    )
    invalid_response = "array(struct('invalid' AS section, '' AS item, 0L AS n_docs))"
    results = lookup_join(
        ensure_min_partitions(parsed),
        materialize(responses),
        _RANGE,
        "request_id",
        "left",
    )
    return results.selectExpr(
        "request_id", f"inline(if(is_valid, answer, {invalid_response}))"
    )


def _parse_listing_requests(requests: DataFrame) -> DataFrame:
    """Parse listing requests into ``is_valid`` and search parameters. An empty sentiment or cursor means no filter."""
    listing_requests = _with_day_range(
        requests.filter("endpoint = 'sentiments'")
    ).fillna({"sentiment": "", "page_cursor": "", "page_limit": str(DEFAULT_PAGE_SIZE)})
    is_valid = (
        F.col("is_valid")
        & is_full_match("page_cursor", f"({STORAGE_ID_PATTERN})?")
        & is_full_match("page_limit", "0*+[1-9][0-9]*+")
    )
    # A limit that overflows int casts to null, which least() skips.
    page_size = F.least(F.col("page_limit").try_cast("int"), F.lit(MAX_PAGE_SIZE))
    parsed_cols = {
        "is_valid": is_valid,
        "page_cursor": F.lower("page_cursor"),
        "page_size": page_size,
    }
    return listing_requests.withColumns(parsed_cols).select(
        "request_id", "is_valid", *_SEARCH
    )


def _assign_positions(
    searches: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Number documents and searches together in listing order, with each search before the documents past its cursor.

    Returns the searches with their ``start``, the documents with their ``position``, and the combined row count.
    """
    day = _day_number(utc_day("ingested_at"), _NO_DAY).alias("day")
    cursors = searches.selectExpr(
        "nullif(page_cursor, '') AS storage_id", "struct(*) AS search"
    )
    combined = documents.select("storage_id", "prediction", day).unionByName(
        cursors, allowMissingColumns=True
    )
    numbered, n_rows = with_position(
        combined, [F.desc_nulls_first("storage_id"), F.asc_nulls_first("search")]
    )
    return (
        numbered.filter("day IS NULL").selectExpr("search.*", "position AS start"),
        numbered.filter("day IS NOT NULL").drop("search"),
        n_rows,
    )


def _build_block_index(
    documents: DataFrame, n_rows: int, leaf_size: int, fan_out: int
) -> dict[int, DataFrame]:
    """Build a multi-level index of document counts by class and day over blocks of consecutive positions.

    Returns one DataFrame per level, keyed by block width, with one row per ``sentiment`` and ``block``.
    """
    counts = documents.selectExpr(
        "explode(if(prediction != '', array('', prediction), array(''))) AS sentiment",
        f"position DIV {leaf_size} AS block",
        "day",
        "1L AS n_docs",
    )
    levels, width = {}, leaf_size
    while not levels or width < n_rows:
        levels[width] = materialize(
            counts.groupBy("sentiment", "block", "day")
            .agg(F.sum("n_docs").alias("n_docs"))
            .groupBy("sentiment", "block")
            .agg(F.expr("sort_array(collect_list(struct(day, n_docs))) AS days"))
            .withColumn("parent", F.expr(f"block DIV {fan_out}"))
        )
        counts = levels[width].selectExpr(
            "sentiment", "parent AS block", "inline(days)"
        )
        width *= fan_out
    return levels


def _expand_frontier(frontier: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Replace each search's ``parent`` blocks with only the child blocks needed to fill its page."""
    block_start = F.col("block") * width
    search_start = F.col("start")
    dates_overlap = F.expr(
        "days[0].day <= last_day AND element_at(days, -1).day >= first_day"
    )
    n_matches = F.expr(
        "aggregate(days, 0L, (n, c) -> n + if(c.day BETWEEN first_day AND last_day, c.n_docs, 0))"
    )
    children = (
        lookup_join(frontier, blocks, ["sentiment", "parent"], "start")
        .filter((block_start + width > search_start) & dates_overlap)
        .select(*_SEARCH, "start", "block", n_matches.alias("n_matches"))
    )
    # Matches in a search's starting block may precede its cursor, so exclude them from the running total.
    n_guaranteed = F.when(block_start > search_start, F.col("n_matches")).otherwise(0)
    n_before = (
        F.sum(n_guaranteed).over(Window.partitionBy("start").orderBy("block"))
        - n_guaranteed
    )
    required_blocks = children.withColumn("n_before", n_before).filter(
        "n_matches > 0 AND n_before < page_size"
    )
    return required_blocks.selectExpr(*_SEARCH, "start", "block AS parent")


def _find_pages(
    searches: DataFrame, documents: DataFrame, leaf_size: int, fan_out: int
) -> DataFrame:
    """Return each search that has matches with its ``page``, an array of storage ids in listing order."""
    numbered_searches, numbered_docs, n_rows = _assign_positions(searches, documents)
    frontier = ensure_min_partitions(numbered_searches).withColumn(
        "parent", F.lit(0).cast("long")
    )
    for width, blocks in reversed(
        _build_block_index(numbered_docs, n_rows, leaf_size, fan_out).items()
    ):
        frontier = ensure_min_partitions(
            materialize(_expand_frontier(frontier, blocks, width))
        )

    leaves = numbered_docs.withColumn("parent", F.expr(f"position DIV {leaf_size}"))
    matches = lookup_join(frontier, leaves, ["parent"], "start").filter(
        "position > start AND day BETWEEN first_day AND last_day AND sentiment IN ('', prediction)"
    )
    # After index pruning, each search collects at most page_size + 2 * leaf_size matches.
    page = F.expr(
        "slice(sort_array(collect_list(storage_id), false), 1, page_size) AS page"
    )
    return matches.groupBy(*_SEARCH).agg(page)


def process_listing_requests(
    requests: DataFrame, documents: DataFrame, leaf_size: int = 128, fan_out: int = 128
) -> DataFrame:
    """Return the storage ids for each listing request, or a single row with status 'empty' or 'invalid'.

    Identical requests are deduplicated into one search. Each search traverses a tree index of daily counts over
    the documents in listing order, keeping at most ``page_size + 1`` blocks at each of O(log n) levels.
    Only documents in the remaining leaf blocks are checked against its filters.
    """
    parsed = _parse_listing_requests(requests)
    searches = parsed.filter("is_valid").select(*_SEARCH).distinct()
    pages = materialize(
        _find_pages(searches, documents, leaf_size, fan_out).withColumn(
            "is_valid", F.lit(True)
        )
    )
    results = lookup_join(
        ensure_min_partitions(parsed),
        pages,
        ["is_valid", *_SEARCH],
        "request_id",
        "left",
    ).selectExpr(
        "request_id",
        "CASE WHEN NOT is_valid THEN 'invalid' WHEN page IS NULL THEN 'empty' ELSE 'ok' END AS status",
        "element_at(page, -1) AS next_cursor",
        "page",
    )
    items = results.selectExpr("*", "posexplode_outer(page) AS (offset, storage_id)")
    return items.selectExpr(
        "request_id",
        "coalesce(offset + 1, 0) AS pos",
        "status",
        "storage_id",
        "next_cursor",
    )
