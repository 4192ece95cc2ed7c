"""Partition assignment and key-based partition pruning.

Seasons grow in number with the data and are heavily skewed, so tables aren't partitioned by season.
The partition column is `season_bucket`: the season year times one million, plus a shard index.
Games are sharded by a hash of the season code, offset by one for each stripe of game codes, so
large seasons span several shards. Player-level rows are hashed by season and player.

Each year's shard count is a power of two based on its data size. Adding shards doesn't move a row
whose new shard index is within the old range, so the layout can be inferred from existing buckets.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import season_year
from courtlake.functions.ids import extract_game_code
from courtlake.operators.lookup import Lookup

BUCKET_COLUMN = "season_bucket"
BUCKETS_PER_YEAR = 1_000_000
MAX_SHARDS = 2**19
CODES_PER_STRIPE = 512
# Maximum Bloom filter size, in 64-bit words, for a scope that is too large to broadcast.
MAX_FILTER_WORDS = 2**21

# Candidate bucketing columns in priority order. A table uses the first set present in its schema.
_LAYOUTS = (
    ("season_code", "game_code"),
    ("season_code", "game_id"),
    ("season_code", "player_id"),
    ("season_code",),
    (),
)


def get_bucket_layout(columns: Collection[str]) -> tuple[str, ...]:
    """Return the columns that determine a row's bucket."""
    return next(layout for layout in _LAYOUTS if set(layout) <= set(columns))


def bucket_year(layout: tuple[str, ...]) -> Column:
    """Return a row's bucket year, or 0 if the season code is missing or contains no year."""
    return (F.zeroifnull(season_year("season_code")) if layout else F.lit(0)).cast(
        "bigint"
    )


def season_bucket(layout: tuple[str, ...], shard_counts: Mapping[int, int]) -> Column:
    """Compute a row's bucket. Years missing from `shard_counts` default to one shard."""
    map_entries = ", ".join(
        f"{year}L, {count}" for year, count in shard_counts.items() if count > 1
    )
    if not layout or not map_entries:
        return bucket_year(layout) * BUCKETS_PER_YEAR
    if "game_code" in layout or "game_id" in layout:
        game_code = (
            F.col("game_code")
            if "game_code" in layout
            else extract_game_code("game_id")
        )
        shard_key = F.hash("season_code") + F.floor(
            F.zeroifnull(game_code) / CODES_PER_STRIPE
        )
    else:
        shard_key = F.hash(*layout)
    shard_count = F.nvl(
        F.try_element_at(F.expr(f"map({map_entries})"), bucket_year(layout)), F.lit(1)
    )
    return bucket_year(layout) * BUCKETS_PER_YEAR + F.pmod(shard_key, shard_count)


def count_shards_by_year(buckets: Collection[int]) -> dict[int, int]:
    """Infer each year's shard count from a table's existing `buckets`."""
    year_shard_pairs = sorted(divmod(bucket, BUCKETS_PER_YEAR) for bucket in buckets)
    return {year: required_shards(shard + 1) for year, shard in year_shard_pairs}


def required_shards(min_shards: int) -> int:
    """Round `min_shards` up to a power of two, capped at `MAX_SHARDS`."""
    return min(1 << max(min_shards - 1, 0).bit_length(), MAX_SHARDS)


def in_buckets(buckets: Collection[int]) -> Column:
    """Build a partition filter that matches `buckets`."""
    return F.expr(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets)))})"
        if buckets
        else "false"
    )


def in_years(years: Collection[int]) -> Column:
    """Build a partition filter that matches all buckets in `years`."""
    lower_bounds = (year * BUCKETS_PER_YEAR for year in sorted(years))
    predicates = [
        f"{BUCKET_COLUMN} BETWEEN {start} AND {start + MAX_SHARDS}"
        for start in lower_bounds
    ]
    return F.expr(" OR ".join(predicates) or "false")


class Scope(Lookup):
    """The set of keys targeted by a read or write. A scope can be reused across tables."""

    def __init__(self, keys_df: DataFrame, **aggregates: Column):
        super().__init__(
            keys_df,
            years=F.collect_set(bucket_year(get_bucket_layout(keys_df.columns))),
            **aggregates,
        )

    def outside(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join `df` against this scope on `keys`, keeping rows clustered by bucket.

        If the scope is too large to broadcast, only rows that pass a Bloom filter are shuffled.
        """
        if self.fits_broadcast:
            return self.join(df, keys, "left_anti")
        # Equal values of different types have different hashes.
        same_type_keys = [
            key for key in keys if df.select(key).dtypes == self.rows.select(key).dtypes
        ]
        key_hash = f"xxhash64({', '.join(['0', *same_type_keys])})"
        num_words = min(self.measured["rows"], MAX_FILTER_WORDS)
        word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words}) AS _word")
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
        bloom_df = self.rows.groupBy(word_index).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        probed_df = df.select("*", word_index).join(
            F.broadcast(bloom_df), "_word", "left"
        )
        might_match = F.expr(f"(({bitmask}) & ~zeroifnull(_bits)) = 0")
        unmatched_df, candidates_df = (
            probed_df.filter(c).select(df.columns) for c in (~might_match, might_match)
        )
        return unmatched_df.unionByName(
            self.join(candidates_df, keys, "left_anti").hint("rebalance", BUCKET_COLUMN)
        )

    def partitions(
        self,
        keys: Collection[str],
        layout: tuple[str, ...],
        shard_counts: Mapping[int, int],
    ) -> Column:
        """Build a partition filter for buckets that may hold rows matching this scope on `keys`."""
        years = self.measured["years"]
        if "season_code" not in keys:
            return F.lit(True)
        if not set(layout) <= set(keys) or all(
            shard_counts.get(year, 1) == 1 for year in years
        ):
            return in_years(years)
        buckets = (
            self.rows.select(season_bucket(layout, shard_counts)).distinct().collect()
        )
        return in_buckets([bucket for (bucket,) in buckets])
