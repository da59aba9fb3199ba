"""Batch processing of search requests, without joining every request to all of its matches.

Five optimizations keep the cost roughly proportional to the output size:

* Requests with the same criteria are deduplicated into one *search*, which is evaluated once.
* Offers with the same values in all filterable columns form a *group* and match the same searches.
  Searches are joined to groups, and the match count is the sum of the group sizes.
* The top k matches of a search come from the k groups with the highest-ranked top offers, and the
  j-th of those groups contributes at most k - j + 1 of them. Only these offers are ranked.
* Search-group pairs are aggregated map-side. The counts give each search an upper *bound* that
  covers its top k groups, and only the few pairs within that bound are sorted or shuffled.
* Each group is replicated for every active-filter bitmask (``pattern``) in use, with the unfiltered
  columns set to null, so that optional filters become a plain equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal
from staylake.functions.pricing import stay_quote
from staylake.operators.joins import null_safe_join
from staylake.operators.lookups import prepare_lookup, broadcast_if_small
from staylake.operators.ranking import RankLimits, first_rows
from staylake.plans.search import ALL, TEXT_FILTERS, allows_stay, sort_keys
from staylake.scratch import materialize

_FILTER_COLUMNS = [*TEXT_FILTERS, "accommodates"]
_GROUP_KEY = [*_FILTER_COLUMNS, "minimum_nights", "maximum_nights"]
_POSITIONS_PER_BLOCK = 100
# A search's candidate bounds cover roughly these multiples of the number of groups it needs.
_BOUND_MULTIPLIERS = (1, 2, 4, 8, 16, 32, 64)


def process_search_requests(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the result page for each distinct request, with positions, match count and quotes.

    Matches are counted first, so out-of-range pages need no ranking, and each search is ranked only
    up to its last non-empty requested page.
    """
    unique_requests = _distinct_requests(requests)
    searches = materialize(
        unique_requests.select("search")
        .distinct()
        .withColumn("search_id", F.monotonically_increasing_id())
    )
    queues = materialize(_build_queues(summarize_groups(offers)))
    groups = materialize(_collect_queues_by_group(queues))
    masks = _collect_filter_masks(searches)
    match_counts = (
        _match_groups_to_searches(groups, broadcast_if_small(searches), masks)
        .groupBy("search_id")
        .agg(F.sum("offers").alias("total_matches"))
        .join(searches, "search_id")
    )
    pages = (
        unique_requests.join(prepare_lookup(match_counts), "search")
        .withColumn("last", F.least("last", "total_matches"))
        .filter(F.col("first") <= F.col("last"))
    )

    depths = materialize(
        pages.groupBy("search", "search_id").agg(F.max("last").alias("depth"))
    )
    candidates = _candidate_queues(groups, depths, masks)
    return _paginate_matches(
        pages, _rank_top_matches(offers, queues, candidates, RankLimits.of(depths))
    )


def summarize_groups(offers: DataFrame) -> DataFrame:
    """Return each group's offer count (``offers``) and top offer per sort order (``heads``).

    ``quote_requests`` needs only this summary, so it can be stored once and reused across batches.
    """
    top_offers = F.array(*map(F.min, _sort_structs()))
    return offers.groupBy(_GROUP_KEY).agg(
        F.count("*").alias("offers"), top_offers.alias("heads")
    )


def quote_requests(groups: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct request's match count and a quote for its top match.

    No intermediate results are materialized, so this is safe to call from a long-running stream.
    """
    unique_requests = _distinct_requests(requests)
    results = (
        _match_groups_to_searches(
            groups,
            unique_requests.select("search").distinct(),
            _collect_filter_masks(unique_requests),
        )
        .groupBy("search")
        .agg(
            F.sum("offers").alias("total_matches"),
            F.min(F.get("heads", "search.order")).alias("entry"),
        )
    )
    # Rebalance so the aggregate's partitioning doesn't stop AQE from splitting a skewed search key.
    return unique_requests.join(results.hint("rebalance"), "search", "left").select(
        "request_id",
        F.coalesce("total_matches", F.lit(0)).alias("total_matches"),
        "entry.id",
        "entry.season",
        "entry.price_float",
        _total_price(),
    )


def _distinct_requests(requests: DataFrame) -> DataFrame:
    """Return distinct requests with a ``search`` struct and ``first`` and ``last`` page positions.

    A search's ``pattern`` has one bit per filter, and its ``order`` indexes into ``_sort_structs``.
    """
    filters = [F.nullif(name, F.lit(ALL)).alias(name) for name in TEXT_FILTERS]
    filters.append(F.col("guests").alias("accommodates"))
    mask = sum(
        value.isNotNull().cast("int") * (1 << bit) for bit, value in enumerate(filters)
    )
    sort_index = F.coalesce(
        F.array_position(F.lit(list(sort_keys())), F.col("sort_by")), F.lit(0)
    )
    search = F.struct(
        mask.alias("pattern"), *filters, "nights", sort_index.cast("int").alias("order")
    )
    offset = F.col("page_offset").cast("long")
    return requests.select(
        "request_id",
        search.alias("search"),
        F.greatest(offset + 1, F.lit(1)).alias("first"),
        (offset + F.col("page_size")).alias("last"),
    ).distinct()


def _collect_filter_masks(searches: DataFrame) -> list[int]:
    """Collect the distinct filter bitmasks; there is at most one per subset of the filters."""
    return searches.agg(F.collect_set("search.pattern")).first()[0]


def _sort_structs() -> list[Column]:
    """Return offer structs that sort in result order: the default order, then one per sort key."""
    return [
        F.struct(
            key.isNull().alias("last"),
            key.alias("key"),
            F.bitwise_not("id").alias("falling_id"),
            "season",
            "id",
            "price_float",
            "review_scores_rating",
        )
        for key in [F.lit(0.0), *sort_keys().values()]
    ]


def _match_groups_to_searches(
    groups: DataFrame, searches: DataFrame, masks: Sequence[int]
) -> DataFrame:
    """Join each offer group to the searches whose filters it satisfies."""
    mask = F.col("pattern")
    join_condition = (mask == F.col("search.pattern")) & allows_stay(
        F.col("search.nights")
    )
    for bit, name in enumerate(_FILTER_COLUMNS):
        masked_value = F.when(mask.bitwiseAND(1 << bit) > 0, F.col(name))
        join_condition &= F.equal_null(masked_value, f"search.{name}")
    replicated = groups.withColumn(
        "pattern", F.explode(collection_literal(masks, "array<int>"))
    )
    return replicated.join(searches, join_condition)


def _build_queues(groups: DataFrame) -> DataFrame:
    """Assign a ``queue`` id per group and sort ``order``, increasing with its top offer's rank."""
    heads = groups.select(
        *_GROUP_KEY, "offers", F.posexplode("heads").alias("order", "entry")
    )
    sort_cols = {
        f"_{name}": heads.entry[name]
        for name in ("last", "key", "falling_id", "season")
    }
    sorted_heads = (
        heads.withColumns(sort_cols).drop("entry").orderBy("order", *sort_cols)
    )
    return sorted_heads.withColumn("queue", F.monotonically_increasing_id()).drop(
        *sort_cols
    )


def _collect_queues_by_group(queues: DataFrame) -> DataFrame:
    """Return one row per group, with its queue ids in a ``queues`` array indexed by sort order."""
    sort_indices = range(len(_sort_structs()))
    queue_ids = (
        F.max(F.when(F.col("order") == index, F.col("queue"))) for index in sort_indices
    )
    return queues.groupBy(*_GROUP_KEY, "offers").agg(
        F.array(*queue_ids).alias("queues")
    )


def _candidate_queues(
    groups: DataFrame, depths: DataFrame, masks: Sequence[int]
) -> DataFrame:
    """Return a small superset of each search's ``depth`` lowest queue ids.

    The minimum queue id in a random 1/n sample of the groups has about n ids below it, regardless
    of the filters. Several such bounds are sampled, and the lowest one verified to cover ``depth``
    queues is used. If none does, the search keeps all its queues, so sampling never affects the
    final result.
    """
    queue = F.get("queues", "search.order")
    depth = F.col("depth")

    def match_groups(searches: DataFrame) -> DataFrame:
        return _match_groups_to_searches(groups, broadcast_if_small(searches), masks)

    def agg_by_search(searches: DataFrame, agg_expr: Column) -> DataFrame:
        aggregated = match_groups(searches).groupBy("search_id").agg(agg_expr)
        return materialize(depths.join(aggregated, "search_id"))

    scaled_hash = (F.hash(queue) / 2**32 + 0.5) * depth
    minima = [
        F.min(F.when(scaled_hash.between(1 / m, 2 / m), queue))
        for m in _BOUND_MULTIPLIERS
    ]
    with_bounds = agg_by_search(depths, F.array(*minima).alias("bounds"))

    bounds = [F.get("bounds", index) for index in range(len(minima))]
    valid = [
        F.when(F.count_if(queue <= bound) >= F.max(depth), F.max(bound))
        for bound in bounds
    ]
    bounded = agg_by_search(
        with_bounds, F.coalesce(F.least(*valid), F.max(queue)).alias("bound")
    )
    candidates = match_groups(bounded).filter(queue <= F.col("bound"))
    return candidates.select("search_id", "depth", queue.alias("queue"))


def _rank_top_matches(
    offers: DataFrame, queues: DataFrame, candidates: DataFrame, rank_limits: RankLimits
) -> DataFrame:
    """Return each search's top ``depth`` matches with their ``position``.

    Only the queues that can contribute a match are sorted.
    """
    offer_limit = (F.col("depth") - F.col("position") + 1).alias("supply")
    top_queues = first_rows(candidates, ["search_id"], "queue", rank_limits)
    search_queues = materialize(
        top_queues.select("search_id", "depth", "queue", offer_limit)
    )

    max_depths = prepare_lookup(
        search_queues.groupBy("queue").agg(F.max("supply").alias("depth"))
    )
    required_queues = prepare_lookup(queues.join(max_depths, "queue"))
    queue_offers = null_safe_join(offers, required_queues, _GROUP_KEY, "inner").select(
        "queue", "depth", F.get(F.array(*_sort_structs()), "order").alias("entry")
    )
    top_offers = first_rows(queue_offers, ["queue"], "entry", rank_limits).drop("depth")
    eligible = search_queues.join(top_offers, "queue").filter(
        F.col("position") <= F.col("supply")
    )
    candidate_offers = eligible.select("search_id", "depth", "entry")
    return first_rows(candidate_offers, ["search_id"], "entry", rank_limits)


def _paginate_matches(pages: DataFrame, ranked: DataFrame) -> DataFrame:
    """Range join each request to its page of matches, binning positions to limit join fan-out."""

    def to_block(column_name: str) -> Column:
        return F.expr(f"`{column_name}` DIV {_POSITIONS_PER_BLOCK}")

    return (
        pages.withColumn(
            "block", F.explode(F.sequence(to_block("first"), to_block("last")))
        )
        .join(ranked.withColumn("block", to_block("position")), ["search_id", "block"])
        .filter(F.col("position").between(F.col("first"), F.col("last")))
        .select(
            "request_id",
            F.col("position").cast("long"),
            "total_matches",
            "entry.id",
            "entry.season",
            "entry.price_float",
            "entry.review_scores_rating",
            _total_price(),
        )
    )


def _total_price() -> Column:
    quote = stay_quote(F.col("entry.price_float"), F.col("search.nights"))
    return quote["total_price"].alias("total_price")
