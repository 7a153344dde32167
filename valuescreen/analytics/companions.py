"""Exact top-N co-occurrence of tickers in requests, without generating every pair.

A ticker's companions are the tickers requested together with it. Five optimizations keep long and
repeated ticker lists cheap to process:

* Identical lists are deduplicated into one weighted basket.
* A pair must co-occur in at least two requests, so tickers requested only once are pruned.
* Tickers with identical basket sets form an equivalence class (``twins``) and rank by name in
  every result. Only the first N + 1 of a class can be companions, and the remaining members all
  share the same result.
* Pair generation skips each ticker's largest basket (``home``). Candidates from its other baskets
  are looked up there afterwards. Tickers that co-occur only in the home basket tie on count and
  rank by fewest requests, so only the N + 1 least requested need to be considered.
* Most pairs co-occur only once. A fixed-size bitmap of each ticker's baskets gives an upper bound
  on a pair's co-occurrence count, which prunes such pairs before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.text import split_tickers
from valuescreen.operators.combining import salted_join, union_all
from valuescreen.operators.picking import get_top_n_per_key
from valuescreen.workspace import materialize

_MIN_COOCCURRENCES = 2
_BITMAP_WORDS = 16
_TICKER_COLUMNS = ("ticker", "requests", "home")
_COMPANION_COLUMNS = ("companion", "companion_requests")


def find_top_cooccurrences(
    requests: DataFrame, top_n: int = 5, chunk_size: int = 128
) -> DataFrame:
    """Return each ticker's ``top_n`` most frequent companions. Higher Jaccard index breaks ties."""
    basket_tickers = _listed(requests)
    ticker_stats = materialize(_summarize_repeated_tickers(basket_tickers), "tickers")
    representatives = materialize(
        get_top_n_per_key(ticker_stats, ["twins"], ["ticker"], top_n + 1),
        "leading-twins",
    )
    entries = _build_basket_entries(
        basket_tickers, representatives.drop("twins", "place")
    )
    companion_renames = {
        name: f"companion_{name}" for name in ("requests", "bits", "hidden")
    }
    members = entries.drop("home").withColumnsRenamed(
        {"ticker": "companion", **companion_renames}
    )
    candidates = [
        _find_pairs_outside_home_basket(entries, members, chunk_size),
        _find_home_basket_candidates(entries, members, top_n),
    ]
    candidate_pairs = (
        union_all(candidates)
        .where("ticker <> companion")
        .groupBy(*_TICKER_COLUMNS, *_COMPANION_COLUMNS)
        .agg(F.sum("weight").alias("away"))
    )
    home_weights = members.selectExpr(
        "basket AS home", "companion", "weight AS at_home"
    )
    pair_counts = (
        candidate_pairs.join(home_weights, ["home", "companion"], "left")
        .withColumn("together", F.expr("zeroifnull(away) + zeroifnull(at_home)"))
        .where(F.col("together") >= _MIN_COOCCURRENCES)
        .withColumn(
            "jaccard", F.expr("together / (requests + companion_requests - together)")
        )
    )
    rank_order = [F.desc("together"), F.desc("jaccard"), "companion"]
    top_pairs = get_top_n_per_key(pair_counts, ["ticker"], rank_order, top_n)
    companion_struct = F.struct("place", "companion", "together", "jaccard")
    companion_lists = top_pairs.groupBy("ticker").agg(
        F.collect_list(companion_struct).alias("best")
    )
    representative_results = representatives.join(companion_lists, "ticker")
    results_by_class = representative_results.groupBy("twins").agg(
        F.map_from_entries(F.collect_list(F.struct("ticker", "best"))).alias("own"),
        F.max_by("best", "place").alias("shared"),
    )
    ticker_results = salted_join(
        ticker_stats.select("ticker", "twins"), results_by_class, ["twins"], ["ticker"]
    )
    return ticker_results.selectExpr(
        "ticker", "inline(coalesce(try_element_at(own, ticker), shared))"
    )


def _listed(requests: DataFrame) -> DataFrame:
    """Deduplicate requests into weighted baskets and explode to one row per basket and ticker."""
    return (
        requests.groupBy(
            F.sort_array(split_tickers(F.col("tickers_list"))).alias("tickers")
        )
        .agg(F.min("request_id").alias("basket"), F.count("*").alias("weight"))
        .withColumn("size", F.size("tickers"))
        .select("basket", "weight", "size", F.explode("tickers").alias("ticker"))
    )


def _summarize_repeated_tickers(basket_tickers: DataFrame) -> DataFrame:
    """Compute each ticker's request count, home basket, bitmap and 128-bit basket set hash."""
    bit_index = f"pmod(xxhash64(basket), {64 * _BITMAP_WORDS})"
    bitmap_words = (
        F.expr(
            f"bit_or(if({bit_index} DIV 64 = {word}, shiftleft(1L, int({bit_index} % 64)), 0))"
        )
        for word in range(_BITMAP_WORDS)
    )
    ticker_stats = basket_tickers.groupBy("ticker").agg(
        F.sum("weight").alias("requests"),
        F.max_by("basket", F.struct("size", "basket")).alias("home"),
        F.array(*bitmap_words).alias("bits"),
        F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (0, 1))
        ).alias("twins"),
    )
    # Repeated baskets and hash collisions share a bit, so the bitmap undercounts requests.
    uncounted_requests = F.expr(
        "requests - aggregate(bits, 0, (ones, word) -> ones + bit_count(word))"
    )
    return ticker_stats.where(F.col("requests") >= _MIN_COOCCURRENCES).withColumn(
        "hidden", uncounted_requests
    )


def _build_basket_entries(
    basket_tickers: DataFrame, ticker_stats: DataFrame
) -> DataFrame:
    """Restrict baskets to the given tickers, attach their statistics and recompute ``size``."""
    entries = materialize(
        salted_join(basket_tickers, ticker_stats, ["ticker"], ["basket"]), "entries"
    )
    basket_sizes = entries.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(
        salted_join(entries.drop("size"), basket_sizes, ["basket"], ["ticker"]),
        "baskets",
    )


def _find_pairs_outside_home_basket(
    entries: DataFrame, members: DataFrame, chunk_size: int
) -> DataFrame:
    """Generate candidate pairs from each ticker's non-home baskets, chunked for parallelism."""
    join_keys = ["basket", "chunk"]
    num_chunks = F.ceil(F.col("size") / chunk_size)
    member_struct = F.struct(*_COMPANION_COLUMNS, "companion_bits", "companion_hidden")
    member_chunks = (
        members.withColumn("chunk", F.pmod(F.xxhash64("companion"), num_chunks))
        .groupBy(*join_keys)
        .agg(F.collect_list(member_struct).alias("members"))
    )
    # Probe rows are small but fan out after the join. Fix the partition count so that AQE does
    # not coalesce their partitions.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probe_rows = (
        entries.where("basket <> home")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .repartition(num_partitions, *join_keys)
    )
    shared_bits_sql = " + ".join(
        f"bit_count(bits[{word}] & companion_bits[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    upper_bound = F.expr(f"{shared_bits_sql} + least(hidden, companion_hidden)")
    pairs = probe_rows.join(member_chunks, join_keys).select("*", F.inline("members"))
    return pairs.where(upper_bound >= _MIN_COOCCURRENCES).select(
        *_TICKER_COLUMNS, *_COMPANION_COLUMNS, "weight"
    )


def _find_home_basket_candidates(
    entries: DataFrame, members: DataFrame, top_n: int
) -> DataFrame:
    """Return the top candidates from home baskets whose weight alone meets the threshold."""
    meets_threshold = F.col("weight") >= _MIN_COOCCURRENCES
    order_by = ["companion_requests", "companion"]
    least_requested = get_top_n_per_key(
        members.where(meets_threshold), ["basket"], order_by, top_n + 1
    )
    home_entries = entries.where(meets_threshold & (F.col("basket") == F.col("home")))
    candidates = salted_join(
        home_entries,
        least_requested.select("basket", *_COMPANION_COLUMNS),
        ["basket"],
        ["ticker"],
    )
    return candidates.select(*_TICKER_COLUMNS, *_COMPANION_COLUMNS)
