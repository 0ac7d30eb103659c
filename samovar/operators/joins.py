"""Join helpers.

Lookups (tariffs, car classes, the district map) have a fixed size and are
broadcast, but only after their size has been checked: a lookup that has
grown past the bound falls back to an ordinary shuffle join, which adaptive
execution may still turn into a broadcast when the runtime size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup we broadcast without asking the planner: well below the
# default 10 MB broadcast threshold for rows of a few short strings.
LOOKUP_MAX_ROWS = 100_000

# Size of the map of keys that ``possible_matches`` broadcasts: 8 MB of bits.
KEY_MAP_BITS = 1 << 26


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows.

    The count runs on the (small) lookup only.  Beyond the bound the
    DataFrame is returned unmarked and the join shuffles.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those that have no match in ``keys``; all that have one stay.

    Before an inner join on ``key`` this saves shuffling wide rows that the
    join would drop.  Each key sets one bit of a map that is broadcast and has
    the same size for any number of keys.  With more keys more rows stay
    unmatched: 6% of them at 4 million keys, half at 46 million.  Keys whose
    types differ may be equal without having the same hash, so then all rows stay.
    """
    if rows.schema[key].dataType != keys.schema[key].dataType:
        return rows
    place = F.pmod(F.xxhash64(key), F.lit(KEY_MAP_BITS))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    found = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_map"))
    byte = F.conv(F.hex(F.substr(found["_map"], (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    matched = (bucket == found["_bucket"]) & (F.getbit(byte, (position % 8).cast("int")) == 1)
    return rows.join(F.broadcast(found), matched).select(*[rows[c] for c in rows.columns])


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition that treats two nulls in a key column as equal."""
    return reduce(lambda acc, c: acc & c, [left[k].eqNullSafe(right[k]) for k in keys])
