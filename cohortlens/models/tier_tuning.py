"""Tune risk tier thresholds to meet recall targets for dropouts."""

from dataclasses import astuple, dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.operators.frames import with_columns

# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 10_000


@dataclass(frozen=True)
class RecallTargets:
    """The minimum fraction of dropouts that must be in each tier or a higher one."""

    medium: float = 0.8
    high: float = 0.6
    critical: float = 0.4

    def __post_init__(self) -> None:
        if not 1 >= self.medium >= self.high >= self.critical > 0:
            raise ValueError(
                f"Recall targets must fall from at most 1 to above 0, got {self}."
            )


def tune_thresholds_for_recall(
    dropouts_df: DataFrame, targets: RecallTargets
) -> TierThresholds:
    """Return the highest thresholds below 1 that meet the recall targets on the dropouts' ``probability``.

    Falls back to the default thresholds if there are no scored dropouts.
    Only the dropout count per candidate threshold is collected to the driver.
    """
    rounded_df = with_columns(
        dropouts_df.filter("probability IS NOT NULL"),
        step=f"rint(probability * {THRESHOLD_STEPS})",
    )
    binned_df = with_columns(
        rounded_df,
        step=f"least(int(step) - int(step / {THRESHOLD_STEPS} > probability), {THRESHOLD_STEPS - 1})",
    )
    counts = dict(sorted(binned_df.groupBy("step").count().collect(), reverse=True))
    if not counts:
        return DEFAULT_THRESHOLDS
    cumulative_counts = dict(zip(counts, accumulate(counts.values()), strict=True))

    def find_threshold(recall: float) -> float:
        required_count = Fraction(str(recall)) * sum(counts.values())
        return (
            next(
                step
                for step, count in cumulative_counts.items()
                if count >= required_count
            )
            / THRESHOLD_STEPS
        )

    return TierThresholds(*map(find_threshold, astuple(targets)))
