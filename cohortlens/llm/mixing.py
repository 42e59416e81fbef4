"""Mix sources to target weights by Pareto order sampling (Rosen, 1997), using only DataFrame functions.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The remaining
0.4 is a sample in which each document has its own inclusion probability p. With a uniform draw u,
documents are ranked by

    (u / (1 - u)) / (p / (1 - p))

and selected in ascending rank order. The sample size is fixed in advance and, like targets, measured in words.

No source is ever fully sorted, and no text is shuffled unless there are too many sources to broadcast: histograms
locate each source's cutoff rank, and each document is then compared with that cutoff independently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asinh,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    regexp_count,
    struct,
    transform,
    when,
)

from cohortlens.llm.columns import (
    private_name,
    text_or_empty,
    seeded_uniform,
    with_struct_fields,
)
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.operators.frames import with_columns, aggregate_by

MAX_BROADCAST_BYTES = 8 * 2**20

_PLAN_BYTES_PER_SOURCE = 128
_LEVELS_PER_DOUBLING = 8


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null counts as 0."""
    return regexp_count(text_or_empty(column), lit(r"\S+")).cast("long")


def _source_key() -> Column:
    """Build a null-safe join key from ``source``, treating null as its own source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _quantise_preference(preference: Column) -> Column:
    """Round a preference to one of a few thousand positive levels, to keep the preference histogram small."""
    clamped = least(
        greatest(nanvl(preference.cast("double"), lit(0.0)), lit(1e-30)), lit(1e30)
    )
    return F.pow(
        2.0, F.round(log2(clamped) * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing the excess of capped sources until none exceeds its cap."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    is_capped, prev_n_capped = lit(False), -1
    while True:
        n_capped, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        share = (
            (budget - (capped_words or 0)) * weight / uncapped_weight
            if uncapped_weight
            else lit(0.0)
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", when(is_capped, cap).otherwise(least(share, cap))
            )
        is_capped, prev_n_capped = share > cap, n_capped


def _with_sampling_scales(sources: DataFrame, levels: DataFrame) -> DataFrame:
    """Split each target into ``whole`` copies and a ``quota`` of words, and solve for the source's ``scale``.

    With inclusion probabilities ``min(1, scale * preference)``, the expected word count equals the quota.
    Assigning probability 1 to the wrong number of top levels can only underestimate the scale, so take the maximum.
    """
    sources = with_columns(
        sources, whole="coalesce(int(try_divide(target, source_size)), 0)"
    )
    sources = with_columns(sources, quota="target - whole * source_size")
    level_window = Window.partitionBy("source").orderBy(desc("preference"))
    certain = F.sum("words").over(level_window) - col("words")
    uncertain = F.sum(col("words") * col("preference")).over(
        Window.partitionBy("source").orderBy("preference")
    )
    splits = levels.select(
        "source", certain.alias("certain"), uncertain.alias("uncertain")
    )
    scale = "max(try_divide(quota - certain, uncertain))"
    return aggregate_by(sources.join(splits, "source"), sources.columns, scale=scale)


def _inclusion_probability(unit: Column, plan: Column) -> Column:
    return least(coalesce(plan["scale"] * unit["preference"], lit(0.0)), lit(1.0))


def _rank(unit: Column, plan: Column) -> Column:
    """Compute the Pareto rank (draw odds over inclusion odds): 0 if inclusion is certain, null if it is impossible."""
    draw = unit["draw"]
    inclusion = _inclusion_probability(unit, plan)
    return when(inclusion > 0, draw / (1 - draw) * (1 - inclusion) / inclusion)


def _rank_bin(rank: Column) -> Column:
    """Map a rank to one of at most 3,000 order-preserving bins.

    The larger a source, the closer its cutoff rank is to 1, and bins get finer towards 1. So the bin
    containing the cutoff holds O(sqrt(n)) of the source's n documents.
    """
    return floor(64 * asinh(1e6 * log(rank + 1e-300)))


def _find_sample_cutoffs(
    units: DataFrame, join_by_source: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Find each source's cutoff: the ``last_bin`` its sample reaches and the ``last_rank`` selected in it, if any."""
    rank = _rank(col("unit"), col("plan"))
    ranked = units.select(
        "source",
        "unit",
        "unit.size",
        "plan.quota",
        rank.alias("rank"),
        _rank_bin(rank).alias("bin"),
    )
    ranked = ranked.filter("rank IS NOT NULL AND size > 0")

    bins = aggregate_by(ranked, ["source", "quota", "bin"], words="sum(size)")
    bins = with_columns(
        bins,
        room="quota - (sum(words) OVER (PARTITION BY source ORDER BY bin) - words)",
    )
    last_bins = aggregate_by(
        bins.filter("room >= 0"), ["source"], last_bin="max(bin)", room="min(room)"
    )

    last_bin_rows = join_by_source(ranked, last_bins).filter("bin = last_bin")
    ties = aggregate_by(
        last_bin_rows, ["source", "last_bin", "room", "rank"], words="sum(size)"
    )
    ties = with_columns(
        ties,
        fits="sum(words) OVER (PARTITION BY source ORDER BY rank) - words / 2 <= room",
    )
    return aggregate_by(
        ties, ["source", "last_bin"], last_rank="max(IF(fits, rank, NULL))"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, ``inclusion`` and ``copies``.

    A budget of ``budget_share`` of all words is allocated by the (``source``, ``weight``) rows in ``weights``, with
    each source capped at ``max_copies`` times its size. ``inclusion``, the probability of one copy beyond the
    guaranteed ones, is proportional to ``preference`` (by default the size) within 5%, and capped at 1.
    Each source's sampled word count is within half a document of its target. Results are deterministic,
    regardless of partitioning.

    Null is treated as its own source, and a source without a positive weight contributes nothing. Documents without
    words get no copies. A null or non-positive preference counts as the lowest. Rows with the same id and text
    tie in rank, so they count as one large document and are selected or skipped together. Texts are never
    truncated, even when larger than their source's target. Empty input gives empty output.
    """
    key_col, size_col, unit_col, plan_col = (
        private_name(name) for name in ("source", "size", "unit", "plan")
    )
    annotated = docs.withColumns(
        {key_col: _source_key(), size_col: word_count()}
    ).withColumn(
        unit_col,
        struct(
            col(size_col).alias("size"),
            _quantise_preference(
                col(size_col) if preference is None else preference
            ).alias("preference"),
            seeded_uniform("doc_id", "text", seed=seed).alias("draw"),
        ),
    )

    with staging_area(docs.sparkSession) as stage:
        units = stage(
            annotated.select(col(key_col).alias("source"), col(unit_col).alias("unit"))
        )
        levels = aggregate_by(
            units.select("source", "unit.*"),
            ["source", "preference"],
            words="sum(size)",
        )
        source_weights = weights.groupBy(_source_key().alias("source")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = aggregate_by(levels, ["source"], source_size="sum(words)").join(
            source_weights, "source", "left"
        )
        sources = stage(with_columns(sources, weight="greatest(weight, 0D)"))
        n_words, plan_bytes = sources.select(
            F.sum("source_size"), F.sum(octet_length("source") + _PLAN_BYTES_PER_SOURCE)
        ).first()

        def join_by_source(
            df: DataFrame, lookup: DataFrame, on: str = "source", salt: str = "unit"
        ) -> DataFrame:
            if (plan_bytes or 0) <= MAX_BROADCAST_BYTES:
                return df.join(broadcast(lookup), on)
            return salted_join(df, lookup, on, salt)

        quotas = stage(
            _with_sampling_scales(
                _allocate_budget(sources, budget_share * (n_words or 0), max_copies),
                levels,
            )
        )
        cutoffs = _find_sample_cutoffs(
            join_by_source(
                units, quotas.select("source", struct("quota", "scale").alias("plan"))
            ),
            join_by_source,
        )
        fields = struct(
            "source_size", "target", "whole", "scale", "last_bin", "last_rank"
        )
        plans = materialise(
            quotas.join(cutoffs, "source", "left").select(
                col("source").alias(key_col), fields.alias(plan_col)
            )
        )

    unit, plan = col(unit_col), col(plan_col)
    rank = _rank(unit, plan)
    is_sampled = coalesce(
        (_rank_bin(rank) < plan["last_bin"]) | (rank <= plan["last_rank"]), lit(False)
    )
    output_fields = struct(
        col(size_col).alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        when(col(size_col) > 0, _inclusion_probability(unit, plan))
        .otherwise(0.0)
        .alias("inclusion"),
        when(col(size_col) > 0, plan["whole"] + is_sampled.cast("int"))
        .otherwise(0)
        .alias("copies"),
    )
    return with_struct_fields(
        join_by_source(annotated, plans, key_col, unit_col), output_fields
    ).drop(key_col, size_col, unit_col, plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = transform(array_repeat(lit(0), col("copies")), lambda _, i: i)
    return mixed.withColumn("copy", explode(copy_indices))
