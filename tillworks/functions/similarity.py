"""String similarity scoring for fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_match_score(left: Column, right: Column) -> Column:
    """Score the best fuzzy match of the shorter string within the longer one, from 0 to 100.

    The score is the highest normalised Levenshtein similarity between the shorter string and any equal-length
    substring of the longer. An exact substring scores 100, and an empty string scores 0.
    """
    left_is_shorter = F.length(left) <= F.length(right)
    shorter = F.when(left_is_shorter, left).otherwise(right)
    longer = F.when(left_is_shorter, right).otherwise(left)
    width = F.length(shorter)
    starts = F.sequence(F.lit(1), F.length(longer) - width + 1)
    min_distance = F.array_min(
        F.transform(
            starts, lambda start: F.levenshtein(shorter, F.substr(longer, start, width))
        )
    )
    return (
        F.when(width == 0, 0.0)
        .when(longer.contains(shorter), 100.0)
        .otherwise(100 * (1 - min_distance / width))
    )
