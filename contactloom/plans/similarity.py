"""An exact edit-distance join that only compares strings with a matching segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, levenshtein, lit, substring


def edit_distance_join(
    left: DataFrame,
    left_text: Column,
    right: DataFrame,
    right_text: Column,
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs within ``max_distance`` edits of each other, with their Levenshtein ``distance``.

    Each right string is split into ``max_distance + 1`` segments. In any match, at least one segment appears
    unchanged in the left string near its original position (Li, Deng, Wang and Feng, "Pass-Join",
    2011). An equi-join on the segments therefore finds every pair, with a fixed number of join keys per string.
    """
    num_segments = max_distance + 1
    length = col("length")
    segment_index = col("piece_no")
    segment_start = floor(length * segment_index / num_segments).cast("int")
    segment_length = (
        floor(length * (segment_index + 1) / num_segments).cast("int") - segment_start
    )

    indexed = (
        right.withColumns({"right_text": right_text, "length": F.length(right_text)})
        .withColumn("piece_no", explode(lit(list(range(num_segments)))))
        .withColumn("piece", substring("right_text", segment_start + 1, segment_length))
    )
    # Consider the first segment whose cumulative edit count is at most its zero-based index. The edits before it
    # bound its shift, and the remaining edit budget bounds the remaining length difference.
    alignments = ", ".join(
        f"struct({length_diff}, {index}, {shift})"
        for length_diff in range(-max_distance, num_segments)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_distance - index
    )
    probes = (
        left.withColumn("left_text", left_text)
        .selectExpr("*", f"inline(array({alignments})) AS (growth, piece_no, shift)")
        .withColumn("length", F.length("left_text") - col("growth"))
        .withColumn(
            "piece",
            substring("left_text", segment_start + col("shift") + 1, segment_length),
        )
    )
    distance = levenshtein("left_text", "right_text", max_distance).alias("distance")
    candidates = probes.join(indexed, ["length", "piece_no", "piece"]).select(
        *left.columns, *right.columns, distance
    )
    return candidates.filter(col("distance") >= 0).distinct()
