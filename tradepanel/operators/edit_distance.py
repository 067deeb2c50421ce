"""Exact edit-distance join that avoids a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment unchanged and
near its original position. The segments of one side are therefore equi-joined with the few
substrings of the other side that could match them, and the distance is computed only for those
candidate pairs (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.joins import salted_join

_JOIN_KEY = ["_length", "_segment", "_text"]


def join_within_distance(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct row pairs whose strings are at most ``max_distance`` edits apart.

    The result has the columns of both sides plus ``distance``. The two sides must not share any
    column names.
    """
    n_segments = max_distance + 1
    segment_ids = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    index = (
        right.withColumn("_length", F.length(right_col))
        .withColumn("_segment", segment_ids)
        .withColumn("_text", _segment_text(right_col, n_segments, shift=F.lit(0)))
    )

    # At least one unchanged segment has no more edits than segments before it, and likewise
    # after it. This bounds its shift relative to either end of the string.
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    shift = F.col("_shift")
    segment = F.col("_segment")
    probes = (
        left.withColumn("_surplus", offsets)
        .withColumn("_length", F.length(left_col) - F.col("_surplus"))
        .withColumn("_segment", segment_ids)
        .withColumn("_shift", offsets)
        .where(F.abs(shift) <= segment)
        .where(F.abs(F.col("_surplus") - shift) <= max_distance - segment)
        .withColumn("_text", _segment_text(left_col, n_segments, shift))
    )

    distance = F.levenshtein(left_col, right_col, max_distance)
    return (
        salted_join(probes, index, _JOIN_KEY)
        .select(*left.columns, *right.columns, distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _segment_text(text_col: str, n_segments: int, shift: Column) -> Column:
    """Extract the substring at ``_segment``'s bounds for ``_length``, offset by ``shift``."""
    start = F.floor(F.col("_segment") * F.col("_length") / n_segments).cast("int")
    end = F.floor((F.col("_segment") + 1) * F.col("_length") / n_segments).cast("int")
    return F.substring(text_col, start + shift + 1, end - start)
