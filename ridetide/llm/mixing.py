"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame operations.

A source's target implies a fractional number of copies of each document. The fractions are rounded
pairwise: allocated words move randomly between two documents, preserving their sum and each
document's expected value, until one has a full copy or none. The other is then paired with the next
document. Each group's remainder is merged by tree aggregation, so no task holds a whole source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    with_row_key,
    row_key,
    text_or_empty,
)
from ridetide.llm.staging import checkpoint, with_row_offsets
from ridetide.runtime import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_FAN_IN = 128
_SAMPLING_KEY = [*ROW_KEY, "source_key"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = DEFAULT_FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to sample, based on its ``source``.

    Sizes are counts of words split on ASCII whitespace. ``budget`` times the total word count is
    allocated to sources by weight. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed. ``weights`` is either a mapping from source to weight or a
    sequence assigned round-robin to sources in code point order. Each source ends up within half
    a document of its target, regardless of input partitioning.

    Returns per row ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Null is treated as its own source and sorts last. Sources missing from a mapping get weight 0.
    Texts without words get only the integer part of their source's sampling rate. Long texts are
    not truncated. Null and duplicate ids are allowed; rows with the same id, text and source are
    sampled together. Empty input returns no rows.
    """
    return _build_plan(docs, weights, budget, max_repeats, seed, fan_in).drop(
        *_SAMPLING_KEY
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the copy counts from ``plan_mix``, preserving all columns."""
    plan = _build_plan(docs, weights, budget, max_repeats, seed, DEFAULT_FAN_IN)
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(*_SAMPLING_KEY)
        .agg(F.max("copies").alias("copies"))
    )
    keyed_docs = with_row_key(docs).withColumn(
        "source_key", _source_key(F.col("row.source"))
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        keyed_docs.join(copy_counts, _SAMPLING_KEY)
        .select("row", copy_number)
        .select("row.*")
    )


def _build_plan(
    docs, weights: Weights, budget: float, max_repeats: int, seed: int, fan_in: int
):
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0 or fan_in < 2:
        raise InputError(
            "A mix needs weights, no negative setting and a fan-in of at least 2"
        )
    doc_sizes = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        *row_key(),
        _source_key(F.col("source")).alias("source_key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    doc_sizes = checkpoint(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources = checkpoint(_with_source_weights(sources, weights), "sources")
    row_width = 96 + F.zeroifnull(F.avg(F.octet_length("source_key")))
    agg_exprs = F.count("*"), row_width, F.sum("source_size"), F.max("source_rows")
    n_sources, row_bytes, total_words, max_source_rows = sources.agg(*agg_exprs).first()
    targets = sources.withColumn(
        "target",
        _compute_target_size(sources, budget * (total_words or 0), max_repeats),
    )
    doc_targets = lookup_join(doc_sizes, targets, ["source_key"], n_sources, row_bytes)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    doc_targets = doc_targets.withColumns(
        {"whole": F.floor(rate), "fraction": rate - F.floor(rate)}
    )
    rounded_up = _round_fractional_copies(
        doc_targets, max_source_rows or 0, seed, fan_in
    ).withColumn("extra", F.lit(1))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return doc_targets.join(rounded_up, _SAMPLING_KEY, "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        *_SAMPLING_KEY,
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves source ordering, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.array(*(_source_key(F.lit(source)) for source in weights)),
            F.lit([float(weight) for weight in weights.values()]),
        )
        weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source_key")), F.lit(0.0)
        )
        return sources.withColumn("weight", weight)
    # The low 33 bits of this id are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    sorted_sources = sources.repartitionByRange("source_key").sortWithinPartitions(
        "source_key"
    )
    sorted_sources = sorted_sources.withColumns(
        {"task": F.spark_partition_id(), "place": row_index}
    )
    weight_index = ((F.col("rows_before") + F.col("place")) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    ranked_sources = with_row_offsets(checkpoint(sorted_sources, "ordered-sources"))
    return ranked_sources.select(*sources.columns, weight.alias("weight"))


def _compute_target_size(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> Column:
    """Allocate by water-filling: raise words per unit weight until no new source hits its cap."""
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        # Cast to decimal so the sum does not depend on aggregation order.
        uncapped_weight = F.when(~is_capped, weight.cast("decimal(28, 16)"))
        n_capped, capped_words, uncapped_weight_sum = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(uncapped_weight),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight_sum:
            return F.least(cap.cast("double"), weight * words_per_weight)
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / float(uncapped_weight_sum)
        )
        prev_n_capped = n_capped


def _round_fractional_copies(
    doc_targets: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the keys of documents whose fractional copy count is rounded up."""
    sampling_units = (
        doc_targets.filter((F.col("fraction") > 0) & (F.col("size") > 0))
        .groupBy(*_SAMPLING_KEY, "source_rows", "fraction")
        .agg(F.sum("size").cast("double").alias("room"))
    )
    entry = F.struct(
        "room", *ROW_KEY, (F.col("room") * F.col("fraction")).alias("words")
    )
    pending = sampling_units.select("source_key", "source_rows", entry.alias("entry"))
    selected_by_level, subtree_size = [], 1
    while subtree_size < max_source_rows or not selected_by_level:
        subtree_size *= fan_in
        entry_hash = F.xxhash64(
            "entry.key_id", "entry.key_text", F.lit(seed), F.lit(subtree_size)
        )
        node = F.pmod(entry_hash, F.ceil(F.col("source_rows") / subtree_size)).alias(
            "node"
        )
        # Pair the largest documents first so the remainder tends to be small.
        entries = F.sort_array(F.collect_list("entry"), asc=False).alias("entries")
        nodes = pending.groupBy("source_key", "source_rows", node).agg(entries)
        nodes = nodes.withColumn("outcome", _pivotal_sample(F.col("entries"), seed))
        level_result = checkpoint(
            nodes.select("source_key", "source_rows", "outcome.*"), "rounding"
        )
        selected_by_level.append(level_result.select("source_key", F.inline("won")))
        pending = level_result.drop("won")
    selected_remainders = pending.filter(
        2 * F.col("entry.words") >= F.col("entry.room")
    )
    selected = selected_remainders.select("source_key", "entry.*")
    for level_result in selected_by_level:
        selected = selected.unionByName(level_result)
    return selected.select(*_SAMPLING_KEY)


def _pivotal_sample(entries: Column, seed: int) -> Column:
    """Reduce a node's entries to the selected entries (``won``) and one pending ``entry``."""

    def round_pair(state: Column, incoming: Column) -> Column:
        pending = state["entry"]
        total_words = pending["words"] + incoming["words"]
        gain, loss = (
            F.least(entry["room"], total_words) - entry["words"]
            for entry in (pending, incoming)
        )
        keys = [entry[name] for entry in (pending, incoming) for name in ROW_KEY]
        uniform_draw = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / float(
            2**53
        )
        return F.when(
            uniform_draw * (gain + loss) < loss,
            _transfer_words(state, pending, incoming, total_words),
        ).otherwise(_transfer_words(state, incoming, pending, total_words))

    initial_state = _sampling_state(
        F.slice(entries, 1, 0), entries[0], entries[0]["words"]
    )
    return F.aggregate(F.slice(entries, 2, F.size(entries)), initial_state, round_pair)


def _transfer_words(
    state: Column, recipient: Column, donor: Column, total_words: Column
) -> Column:
    """Reallocate words to ``recipient`` until it has a full copy or ``donor`` reaches zero."""
    saturated_state = _sampling_state(
        F.array_append(state["won"], recipient), donor, total_words - recipient["room"]
    )
    return F.when(total_words >= recipient["room"], saturated_state).otherwise(
        _sampling_state(state["won"], recipient, total_words)
    )


def _sampling_state(selected: Column, entry: Column, allocated_words: Column) -> Column:
    entry_schema = "struct<room double, key_id bigint, key_text bigint, words double>"
    state = F.struct(selected, entry.withField("words", allocated_words))
    return state.cast(f"struct<won array<{entry_schema}>, entry {entry_schema}>")
