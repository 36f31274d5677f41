"""Self-joins that generate matching pairs without a full cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, expr

from arrears.operators.sizing import broadcast_if_small
from arrears.operators.skew import find_column_hot_keys, with_group_totals
from arrears.sources.scratch import materialize

TILE_MEMBERS = 256
SHORT_SEGMENT_LENGTH = 3


def generate_member_pairs(
    memberships: DataFrame, group_col: str, member_col: str, size_col: str
) -> DataFrame:
    """Generate each pair of members in a group once, with ``member_a`` < ``member_b``.

    All other columns must be constant within a group. Members are hashed into blocks, and each
    pair of blocks gets its own join key, so a task processes at most two blocks of a group at a
    time regardless of group size.
    """
    num_blocks = f"int(ceil({size_col} / {TILE_MEMBERS}))"
    blocked_df = memberships.where(f"{size_col} > 1").selectExpr(
        "*", f"pmod(hash({member_col}), {num_blocks}) AS _block"
    )
    left_df = blocked_df.selectExpr(
        f"* EXCEPT ({member_col}, _block)",
        f"{member_col} AS _one",
        "_block AS _row",
        f"explode(sequence(_block, {num_blocks} - 1)) AS _column",
    )
    right_df = blocked_df.selectExpr(
        group_col,
        f"{member_col} AS _other",
        "explode(sequence(0, _block)) AS _row",
        "_block AS _column",
    )
    pairs = left_df.join(right_df, [group_col, "_row", "_column"]).where(
        "_row < _column OR _one < _other"
    )
    return pairs.selectExpr(
        "* EXCEPT (_one, _other, _row, _column)",
        "least(_one, _other) AS member_a",
        "greatest(_one, _other) AS member_b",
    )


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """For each ``_id``, collect the ``_stretch`` keys shared with another string as ``_shared``.

    At least one of the strings must be ``_whole`` (masked at its original length). Only the two
    hashes and that flag are shuffled, not the strings.
    """
    keys_df = segments.select("_stretch", "_id", "_whole")
    hot_keys = find_column_hot_keys(keys_df, "_stretch")
    counts_df = with_group_totals(
        keys_df, "_stretch", hot_keys, _texts=count("*"), _any=F.max("_whole")
    )
    shared_df = counts_df.where("_texts > 1 AND _any")
    return materialize(
        shared_df.groupBy("_id").agg(collect_set("_stretch").alias("_shared"))
    )


def find_one_edit_pairs(texts_df: DataFrame, text: str, within: str) -> DataFrame:
    """Find all pairs of strings with a Levenshtein distance of 1.

    Strings are compared within groups defined by the ``within`` column and must be distinct in
    each group. The input is scanned multiple times. The result holds both full rows as the structs
    ``a`` and ``b``, with the string that sorts first in ``a``.

    Two such strings are equal after masking one position: a character in both, or a character in
    the longer and a gap in the shorter. Grouping by the masked string therefore yields only true
    matches. To avoid a key per position for most strings, long segments are masked first, then
    short ones, and a segment is split further only if another string shares its key.
    """

    def build_mask_key(start: str, end: str) -> str:
        """Build SQL that hashes the string, treated as ``_size`` long, with [start, end) masked."""
        return f"xxhash64({within}, _size, left({text}, {start}), right({text}, _size - ({end})))"

    def split_segments(segments: DataFrame, width: str | int) -> DataFrame:
        return (
            segments.withColumn(
                "_start", expr(f"explode(sequence(_start, _end - 1, {width}))")
            )
            .withColumn("_end", expr(f"least(_start + {width}, _end)"))
            .withColumn("_stretch", expr(build_mask_key("_start", "_end")))
        )

    def build_long_segments(df: DataFrame) -> DataFrame:
        sized_df = df.selectExpr(
            "*", f"explode(array(length({text}), length({text}) + 1)) AS _size"
        )
        unsplit_df = sized_df.where("_size > 0").selectExpr(
            "*", "0 AS _start", "_size AS _end", f"_size = length({text}) AS _whole"
        )
        return split_segments(unsplit_df, "int(2 * ceil(sqrt(_size)))")

    def build_short_segments(df: DataFrame) -> DataFrame:
        return split_segments(
            build_long_segments(df).where("array_contains(_long, _stretch)"),
            SHORT_SEGMENT_LENGTH,
        )

    # Hash collisions on ``_id`` are harmless: the colliding strings only get extra candidate keys.
    hashed_df = texts_df.withColumn("_id", F.hash(within, text))
    long_keys = _find_shared_segments(build_long_segments(hashed_df)).withColumnRenamed(
        "_shared", "_long"
    )
    candidates = materialize(hashed_df.join(broadcast_if_small(long_keys), "_id"))
    short_keys = _find_shared_segments(build_short_segments(candidates))
    masked_df = (
        build_short_segments(candidates.join(broadcast_if_small(short_keys), "_id"))
        .where("array_contains(_shared, _stretch)")
        .selectExpr("*", "explode(sequence(_start, _end - 1)) AS _at")
        .selectExpr(
            f"struct({', '.join(texts_df.columns)}) AS row",
            f"{build_mask_key('_at', '_at + 1')} AS _place",
        )
    )
    # Strings with the same mask key differ by one character, so alphabet size bounds each group.
    match_groups = (
        masked_df.withColumn("_texts", expr("count(*) OVER (PARTITION BY _place)"))
        .where("_texts > 1")
        .groupBy("_place")
        .agg(collect_list("row").alias("rows"))
    )
    return (
        match_groups.selectExpr("rows", "explode(rows) AS a")
        .selectExpr(
            "a", f"explode(filter(rows, other -> other.{text} > a.{text})) AS b"
        )
        .distinct()
        .where(f"a.{within} = b.{within} AND levenshtein(a.{text}, b.{text}, 1) = 1")
    )
