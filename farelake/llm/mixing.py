"""Mix sources to target weights by sampling whole documents, using only built-in Spark functions.

A source's target divided by its size is the expected number of copies of each of its documents.
The integer part is always included. The fractional part is resolved by pivotal dependent rounding
(Deville and Tillé, 1998; Srinivasan, 2001): each step combines the mass (expected words) of two
documents and reallocates it with an unbiased draw, so that one of them is either fully selected or
dropped. The other carries the residual mass into the next step.

Each step preserves both the source's total and every document's expected copies. The steps form a
tournament over a reduction tree whose fan-in is bounded regardless of the source's size.

A document that makes up a large share of its source would tend to remain unresolved at the end.
Such documents are therefore rounded first, against a pool of all the others. The pool's resulting
mass is then distributed among its members.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    asc_nulls_last,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm.corpus import document_key, uniform, temp_column_name, text_or_empty
from farelake.operators.keyed import join_skewed_lookup
from farelake.operators.running import with_exclusive_prefix_sum
from farelake.sources.scratch import materialize

FAN_IN = 128

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fewer than 20 documents per source can exceed this share of its words.
_LARGE_SHARE = 0.05
_POOL = -1

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row to sample, based on its ``source`` and word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that is
    assigned cyclically to the sources in code point order. Null counts as a source and sorts last.
    The overall budget is ``total_share`` of all words. Each target is capped at ``max_repeats``
    times the source's size, and the excess is redistributed by weight.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``copies``,
    ``source`` and ``document``. The one document per source still unresolved after the last pivotal
    step is rounded to the nearest whole copy, so a source misses its target by at most half that
    document's size. Texts without words are never sampled. Duplicate rows are rounded together as
    one document. The result depends on ``seed``, but not on row order or partitioning.
    """
    if fan_in < 2:
        raise ValueError("the tree needs a fan-in of 2 or more")
    sizes_df = materialize(
        documents.select(
            _document_source_key().alias("identity"),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    ).frame
    units_df = sizes_df.groupBy("identity").agg(
        F.min("row").alias("unit"),
        F.sum("size").alias("words"),
        count("*").alias("rows"),
    )
    # Wrap the source in a struct to get a null-safe join key.
    units_df = materialize(
        units_df.withColumn("origin", struct("identity.source")), "units"
    ).frame
    sources_df = units_df.groupBy("origin").agg(
        F.sum("words").alias("source_size"), count("*").alias("units")
    )
    targets_df = _with_targets(
        _with_weights(sources_df, weights), total_share, max_repeats
    )

    expected_copies = when(
        col("words") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    joined_df = join_skewed_lookup(
        units_df, targets_df, "origin", salt="unit", uses="units"
    )
    units_df = materialize(
        joined_df.withColumn("due", least(expected_copies, lit(max_repeats))), "due"
    ).frame
    rounded_up_df = _round_fractions(units_df, seed, fan_in).withColumn("extra", lit(1))
    copies_df = units_df.join(rounded_up_df, "unit", "left").select(
        *("identity", "rows", "source_size", "target"),
        (floor("due") + zeroifnull("extra")).alias("copies"),
    )
    return join_skewed_lookup(
        sizes_df, copies_df, "identity", salt="row", uses="rows"
    ).select(
        *("identity.document.doc_id", "size", "source_size", "target"),
        (col("size") * col("copies")).alias("taken"),
        *("copies", "identity.source", "identity.document"),
    )


def apply_mix_plan(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Emit each row unchanged, as many times as :func:`plan_mix` planned for these documents."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    selected_df = (
        plan_df.filter(col("copies") > 0)
        .select(
            struct("document", "source").alias(key_col), col("copies").alias(copies_col)
        )
        .distinct()
    )
    joined_df = documents.join(selected_df, _document_source_key() == col(key_col))
    return joined_df.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _document_source_key() -> Column:
    return struct(document_key(), col("source").cast("string").alias("source"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("the mix needs weights, and none may be negative")
    weight_array = lit([float(value) for value in values])
    named_df = sources_df.withColumn("source", col("origin.source"))
    if isinstance(weights, Mapping):
        is_match = transform(
            lit(list(weights)), lambda name: name.eqNullSafe(col("source"))
        )
        weight = get(weight_array, array_position(is_match, True).cast("int") - 1)
        return named_df.select(*sources_df.columns, zeroifnull(weight).alias("weight"))
    ranked_df = with_exclusive_prefix_sum(
        named_df, [asc_nulls_last("source")], lit(1), "rank"
    )
    weight = weight_array[(col("rank") % len(values)).cast("int")]
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _with_targets(
    sources_df: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    materialized = materialize(
        sources_df, "sources", words=zeroifnull(F.sum("source_size"))
    )
    budget = materialized.measures["words"] * total_share
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = materialized.frame.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, col("source_size")))),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return materialized.frame.withColumn(
                "target", least(weight * words_per_weight, cap)
            )
        words_per_weight = max(
            words_per_weight,
            (budget - capped_words * max_repeats) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _round_fractions(units_df: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Return each ``unit`` whose fractional copy count is rounded up."""
    candidates_df = units_df.withColumns(
        {"fraction": col("due") - floor("due"), "lot": xxhash64(lit(seed), "identity")}
    ).filter(col("fraction") > 0)
    is_large = col("words") > col("source_size") * _LARGE_SHARE
    small_df = candidates_df.filter(~is_large)
    pools_df = small_df.groupBy("origin", "fraction").agg(
        F.sum("words").alias("words"),
        lit(_POOL).alias("unit"),
        bit_xor("lot").alias("lot"),
    )
    mass = col("fraction") * col("words")
    initial_df = (
        candidates_df.filter(is_large).select(*pools_df.columns).union(pools_df)
    )
    first_level_df = _run_tournament_level(
        initial_df.withColumns({"mass": mass, "nodes": lit(1)}), level=0
    ).frame

    pool_fraction = when(col("unit") == _POOL, col("mass") / col("words")).otherwise(
        array_contains("winners", _POOL).cast("double")
    )
    fractions_df = first_level_df.select("origin", pool_fraction.alias("fraction"))
    unresolved_df = join_skewed_lookup(
        small_df.drop("fraction"), fractions_df, "origin", salt="unit"
    ).withColumns({"mass": mass, "nodes": col("units")})
    level_dfs = [first_level_df]
    while True:
        num_nodes = ceil(col("nodes") / fan_in)
        level_result = _run_tournament_level(
            unresolved_df.withColumn("nodes", num_nodes), len(level_dfs)
        )
        unresolved_df = level_result.frame
        level_dfs.append(unresolved_df)
        if level_result.measures["widest"] <= 1:
            break
    rounded_residuals_df = (
        first_level_df.union(unresolved_df)
        .filter(2 * col("mass") >= col("words"))
        .select("unit")
    )
    selected_df = reduce(DataFrame.union, level_dfs).select(explode("winners"))
    return rounded_residuals_df.union(selected_df).filter(col("unit") != _POOL)


def _run_tournament_level(candidates_df: DataFrame, level: int) -> Materialized:
    """Hash each source's candidates into ``nodes`` groups and run pivotal rounding in each.

    Returns one row per group, with its selected units (``winners``) and its unresolved unit.
    """
    entry = struct(
        "words", "lot", uniform("lot", lit(level)).alias("draw"), "unit", "mass"
    )
    outcomes_df = (
        candidates_df.groupBy(
            "origin", "nodes", pmod(xxhash64(lit(level), "lot"), "nodes")
        )
        # Process long documents first, so that the unresolved one tends to be short.
        .agg(sort_array(collect_list(entry), asc=False).alias("entries"))
        .select("origin", "nodes", _run_tournament(col("entries")).alias("outcome"))
        .select(
            *("origin", "nodes", "outcome.winners", "outcome.mass"),
            *(f"outcome.holder.{name}" for name in ("unit", "words", "lot")),
        )
    )
    return materialize(outcomes_df, "duels", widest=zeroifnull(F.max("nodes")))


def _run_tournament(entries: Column) -> Column:
    """Reduce a node's entries to its ``winners``, residual ``mass`` and unresolved ``holder``."""
    initial_state = struct(
        entries[0].alias("holder"),
        entries[0]["mass"].alias("mass"),
        array().cast("array<long>").alias("winners"),
    )
    return aggregate(F.slice(entries, 2, size(entries)), initial_state, _pivotal_step)


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Assign as much of two units' combined mass as possible to one of them.

    The recipient is chosen at random, with probabilities that preserve each unit's expected mass.
    """
    holder = state["holder"]
    total_mass = state["mass"] + challenger["mass"]
    max_mass = least(holder["words"], total_mass)
    min_mass = greatest(total_mass - challenger["words"], lit(0.0))
    holder_is_recipient = (
        challenger["draw"] * (max_mass - min_mass) < state["mass"] - min_mass
    )
    recipient = when(holder_is_recipient, holder).otherwise(challenger)
    donor = when(holder_is_recipient, challenger).otherwise(holder)
    recipient_selected_state = struct(
        donor.alias("holder"),
        (total_mass - recipient["words"]).alias("mass"),
        concat(state["winners"], array(recipient["unit"])).alias("winners"),
    )
    donor_dropped_state = struct(
        recipient.alias("holder"),
        total_mass.alias("mass"),
        state["winners"].alias("winners"),
    )
    return when(total_mass >= recipient["words"], recipient_selected_state).otherwise(
        donor_dropped_state
    )
