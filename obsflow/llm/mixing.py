"""Mix sources to target weights using pivotal sampling (dependent rounding) in pure Spark SQL.

A source's target implies a fractional number of copies of each of its documents. The integer part is always kept.
The fractional parts are rounded pairwise: probability mass, measured in words, moves between two documents until
one has an inclusion probability of 0 or 1, with odds that preserve both expectations (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). The other is paired with the next one.

Each node of a reduction tree rounds a bounded group and passes its one undecided document to its parent. A source of
any size is therefore distributed across tasks, and its rounding error is less than the one document left at the root.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from obsflow.functions.salts import NUM_SALTS
from obsflow.llm.copies import add_copy_index_in_read_order, replicate_rows
from obsflow.llm.rows import document_key, let, pack_row, unpack_row
from obsflow.llm.tables import read_documents
from obsflow.operators.joins import with_join_hint
from obsflow.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, using ``None`` for the null source. Unlisted sources get weight 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(0.0))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with the null source last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        # These IDs store the partition ID above a 33-bit row index, which gives a global rank without a single-partition sort.
        indexed_df = sources_df.orderBy(asc_nulls_last("source")).withColumn(
            "number", monotonically_increasing_id()
        )
        indexed_df = materialize(indexed_df, "sources").withColumn(
            "task", shiftright("number", 33)
        )
        partition_counts = indexed_df.groupBy("task").count().collect()
        offset_entries = []
        total = 0
        for partition_id, count in sorted(partition_counts):
            offset_entries = [*offset_entries, lit(partition_id), lit(total)]
            total = total + count
        offsets = create_map(*offset_entries).cast("map<long, long>")
        rank = offsets[col("task")] + col("number").bitwiseAND(2**33 - 1)
        weight = get(
            lit([float(weight) for weight in weights]),
            (rank % len(weights)).cast("int"),
        )
        return indexed_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Return each row's ID, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Sources without a positive weight get
    no copies.

    Null is treated as a separate source. Null and empty texts have size 0; they carry no probability mass and are
    rounded independently. Long texts are not truncated. Duplicate rows (same ID, text and source) are all counted and
    split their copies evenly, so a source stays within one document of its target however many duplicates it has.
    Other rows with a null or duplicate ID are sampled separately. Other columns are ignored, and empty input produces
    empty output. The result is deterministic for the given rows and arguments.
    """
    units_df = _count_units(docs, _unit_key(id_col, text_col, source_col), text_col)
    plan_df = _build_sampling_plan(
        units_df, weighting, budget, max_repeats, seed, fan_in
    )
    expanded_df = replicate_rows(plan_df, "unit", "rows").withColumn(
        "copies", _copies_per_row()
    )
    return expanded_df.select(
        col("unit.doc.id").alias(id_col),
        "unit.source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, leaving all columns unchanged, including the ID.

    If duplicate rows (same ID, text and source) cannot split their copies evenly, those read first get one extra.
    """
    unit_key = _unit_key(id_col, text_col, source_col)
    units_df = _count_units(docs, unit_key, text_col)
    packed_df = pack_row(docs, unit=unit_key)
    packed_df = (
        packed_df.withColumn("copy", lit(0))
        if units_df.filter("rows > 1").isEmpty()
        else add_copy_index_in_read_order(packed_df, "unit")
    )
    plan_df = _build_sampling_plan(
        units_df, weighting, budget, max_repeats, seed, fan_in
    ).filter("total > 0")
    salted_plan_df = plan_df.selectExpr(
        "unit",
        "rows",
        "total",
        f"explode(sequence(0, least(rows, {NUM_SALTS}) - 1)) AS salt",
    )
    sampled_df = packed_df.withColumn("salt", col("copy") % NUM_SALTS).join(
        salted_plan_df, ["unit", "salt"]
    )
    return unpack_row(
        sampled_df.select(
            "row", explode(array_repeat(lit(0), _copies_per_row().cast("int")))
        )
    )


def _unit_key(id_col: str, text_col: str, source_col: str) -> Column:
    return struct(
        document_key(id_col, text_col).alias("doc"), col(source_col).alias("source")
    )


def _count_units(docs: DataFrame, unit_key: Column, text_col: str) -> DataFrame:
    """Return one row per sampling ``unit`` (distinct ID, text and source) with its ``size`` and count of ``rows``."""
    size = regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("long")
    return materialize(
        docs.groupBy(unit_key.alias("unit"), size.alias("size")).agg(
            F.count("*").alias("rows")
        ),
        "units",
    )


def _copies_per_row() -> Column:
    """Return the copies for the row at index ``copy`` when a unit's ``total`` is split round-robin over its ``rows``."""
    return expr("(total + rows - 1 - copy) DIV rows")


def _build_sampling_plan(
    units_df: DataFrame,
    weighting: Weighting,
    budget: float,
    max_repeats: float,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return each unit with its ``source_size``, source ``target`` and ``total`` copies across its rows."""
    if fan_in < 2 or budget < 0 or max_repeats < 0:
        raise ValueError(
            "fan_in must be at least 2, and neither budget nor max_repeats may be negative"
        )
    size, row_count = col("size"), col("rows")
    sources_df = units_df.groupBy("unit.source").agg(
        F.sum(size * row_count).alias("source_size"), F.count("*").alias("units")
    )
    sources_df = _add_source_targets(
        materialize(weighting(sources_df), "weights"), budget, max_repeats
    )
    max_source_units = sources_df.agg(F.max("units")).first()[0] or 0

    unit_rates_df = units_df.join(
        with_join_hint(sources_df, "targets"),
        col("unit.source").eqNullSafe(col("source")),
    )
    expected_copies = col("rate") * row_count
    fraction = expected_copies - floor(expected_copies)
    candidates_df = unit_rates_df.filter((fraction > 0) & (size > 0)).select(
        pmod(xxhash64(lit(f"leaf {seed}"), "unit"), ceil(col("units") / fan_in)).alias(
            "node"
        ),
        struct("unit", size.alias("room"), (fraction * size).alias("mass")).alias(
            "entrant"
        ),
    )
    rounded_up_df = _select_rounded_up_units(
        candidates_df, max_source_units, fan_in, seed
    ).withColumn("won", lit(True))
    round_up_empty = (size == 0) & (
        _seeded_uniform(f"wordless {seed}", col("unit")) < fraction
    )
    total_copies = floor(expected_copies) + coalesce("won", round_up_empty).cast("long")
    joined_df = unit_rates_df.join(rounded_up_df, "unit", "left")
    return joined_df.select(
        "unit", "rows", "size", "source_size", "target", total_copies.alias("total")
    )


def _add_source_targets(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` word count and the sampling ``rate`` (copies per document) needed to reach it."""
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    # Water-filling: each iteration raises the words per unit of weight by redistributing the excess of capped sources.
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (words_per_weight * weight >= max_repeats * size)
        remaining_budget = budget * F.sum(size) - max_repeats * F.sum(
            when(is_capped, size).otherwise(0)
        )
        uncapped_weight = when(~is_capped & (weight > 0), weight)
        uncapped_count, share = sources_df.agg(
            F.count(uncapped_weight),
            try_divide(remaining_budget, F.sum(uncapped_weight)),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            break
        words_per_weight = max(words_per_weight, share)
        prev_uncapped_count = uncapped_count
    target = least(words_per_weight * weight, float(max_repeats) * size)
    return sources_df.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )


def _select_rounded_up_units(
    candidates_df: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``unit`` of every candidate that is rounded up, reducing each source's tree from leaves to root."""
    selected_dfs, level = [], 0
    while level == 0 or fan_in**level < max_source_units:
        unit_key = col("entrant.unit")
        candidate_with_draws = struct(
            _seeded_uniform(f"turn {seed} {level}", unit_key).alias("turn"),
            _seeded_uniform(f"luck {seed} {level}", unit_key).alias("luck"),
            "entrant",
        )
        nodes_df = candidates_df.groupBy("entrant.unit.source", "node").agg(
            sort_array(collect_list(candidate_with_draws)).alias("queue")
        )
        outcomes_df = materialize(
            nodes_df.select(
                "node", _run_pivotal_sampling(col("queue")).alias("outcome")
            ),
            "rounding",
        )
        selected_dfs.append(
            outcomes_df.select(explode("outcome.winners").alias("unit"))
        )
        candidates_df = outcomes_df.selectExpr(
            f"node DIV {fan_in} AS node", "outcome.holder AS entrant"
        )
        level = level + 1
    round_up_root = _seeded_uniform(f"root {seed}", col("entrant.unit")) * col(
        "entrant.room"
    ) < col("entrant.mass")
    return reduce(
        DataFrame.unionByName,
        selected_dfs,
        candidates_df.filter(round_up_root).select("entrant.unit"),
    )


def _run_pivotal_sampling(queue: Column) -> Column:
    """Round a node's candidates pairwise, returning rounded-up units (``winners``) and the undecided one (``holder``)."""

    def make_state(pivot: Column, selected: Column) -> Column:
        return struct(pivot.alias("holder"), selected.alias("winners"))

    def round_pair(acc: Column, item: Column) -> Column:
        pivot = acc["holder"]
        candidate = item["entrant"]
        selected = acc["winners"]
        total_mass = pivot["mass"] + candidate["mass"]
        max_mass = least(pivot["room"], total_mass)
        min_mass = greatest(total_mass - candidate["room"], lit(0.0))

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            rounded_up_state = make_state(
                donor.withField("mass", total_mass - recipient["room"]),
                array_append(selected, recipient["unit"]),
            )
            return when(total_mass >= recipient["room"], rounded_up_state).otherwise(
                make_state(recipient.withField("mass", total_mass), selected)
            )

        pivot_receives_mass = (
            item["luck"] * (max_mass - min_mass) < pivot["mass"] - min_mass
        )
        return when(pivot_receives_mass, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    def reduce_candidates(items: Column) -> Column:
        first = items[0]["entrant"]
        return aggregate(
            F.slice(items, 2, F.size(items)),
            make_state(first, array_repeat(first["unit"], 0)),
            round_pair,
        )

    return let(queue, reduce_candidates)


def _seeded_uniform(seed_label: str, unit_key: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the label and key."""
    return shiftrightunsigned(xxhash64(lit(seed_label), unit_key), 11) / float(2**53)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words ``taken`` per document with round-robin weights 5, 2, 1 and a budget of 150% of all words."""
    plan_df = plan_mix(
        read_documents(spark, data_dir),
        round_robin_weights([5, 2, 1]),
        budget=1.5,
        max_repeats=2,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
