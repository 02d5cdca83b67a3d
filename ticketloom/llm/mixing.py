"""Mix corpus sources to target weights, in fixed-size blocks of words.

Blocks are apportioned to sources by the Sainte-Laguë method, then to each source's shards in the
same way. A shard is a seeded hash partition of a source's documents, small enough for one task. Its
documents are concatenated in a seeded order, repeated for each epoch, and its quota is filled from
the start of that stream. Each shard therefore truncates at most one document, and no document is
repeated until every document in its shard has been used once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    split,
    when,
    xxhash64,
)

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.llm.corpus import Corpus, store
from ticketloom.ordering import look_back, rank_within, with_totals
from ticketloom.runtime import MaterializedFrame

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 32,
    shard_words: int = 2**18,
    seed: int = 0,
) -> DataFrame:
    """Compute a deterministic plan of how many words to take from each document.

    A null source is treated as its own source. Null or empty text has size 0 and contributes
    nothing. Rows with a null or duplicate id each get a result, empty input produces empty output,
    and result columns overwrite existing columns of the same name.

    Args:
        weights: A mapping from source to weight, where missing sources get 0, or a sequence that is
            cycled over the sources in code point order, with null last.
        share: The size of the mix, as a fraction of the total word count.
        max_epochs: The maximum number of times a document may be used. A source at this cap
            contributes all its words, including partial blocks, and its shortfall is redistributed
            to the other sources by weight.
        block_words: The allocation unit, in words. Each source is within about one block of target.
        shard_words: The approximate number of words per shard.

    Returns:
        The documents with their ``size`` in words (split on ASCII whitespace), the ``source_size``
        and ``target`` of their source, their ``shard`` within it, and the number of words
        ``taken``, including repeats.
    """
    require_columns(docs, "documents", "source")
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or min(max_epochs, block_words, shard_words) < 1
    ):
        raise InvalidInput("need weights and a share of at least 0, and positive sizes")
    corpus = Corpus.of(docs)
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    source_key = coalesce(concat(lit("0"), "source"), lit("1"))
    doc_sizes = store(
        corpus.select(source_key.alias("name"), word_count.alias("size"))
    ).frame

    num_shards = ceil(F.sum(col("size") + 1) / shard_words).alias("shards")
    sources = store(
        doc_sizes.groupBy("name").agg(F.sum("size").alias("source_size"), num_shards)
    )
    targets = _compute_source_targets(sources, weights, share, max_epochs)
    total_blocks = lit(round((targets.metrics["words"] or 0) / block_words))
    apportioned = apportion(
        targets.frame.withColumn("seats", total_blocks),
        [],
        "name",
        "target",
        targets.rows,
    )
    source_quotas = store(
        apportioned.select("name", "source_size", "target", "shards", "won")
    )

    shard_id = pmod(xxhash64(lit(seed), "doc"), "shards")
    sharded_docs = doc_sizes.join(source_quotas.lookup(), "name").withColumn(
        "shard", shard_id
    )
    at_cap = (col("target") >= col("source_size") * max_epochs).alias("at_cap")
    shards = sharded_docs.groupBy("name", "shard", at_cap, col("won").alias("seats"))
    shards = store(shards.agg(F.sum("size").alias("shard_size")))
    word_quota = when(~col("at_cap"), col("won") * block_words)
    capped_quota = least(word_quota, col("shard_size") * max_epochs).alias("words")
    shard_quotas = apportion(shards.frame, ["name"], "shard", "shard_size", shards.rows)
    shard_quotas = store(
        shard_quotas.select("name", "shard", "shard_size", capped_quota)
    )

    shard_window = Window.partitionBy("name", "shard").orderBy(
        xxhash64("doc", lit(seed)), "doc"
    )
    taken_sql = """if(size = 0, 0,
        size * (words div shard_size) + least(greatest(words % shard_size - offset, 0), size))"""
    plan = (
        sharded_docs.join(shard_quotas.lookup(), ["name", "shard"])
        .withColumn("offset", F.sum("size").over(shard_window) - col("size"))
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            "shard",
            expr(taken_sql).alias("taken"),
        )
    )
    return corpus.attach(store(plan).frame)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result to one row per document and 0-based ``epoch`` that uses it.

    ``size`` is the output row's word count. If a quota ends mid-document, ``text`` is truncated.
    """
    selected_docs = plan.where("taken > 0")
    exploded = selected_docs.withColumn(
        "epoch", explode(expr("sequence(0, int((taken - 1) div size))"))
    )
    word_count = expr("least(size, taken - epoch * size)")
    truncated_text = array_join(
        F.slice(split("text", r"(?<=\S)(?=\s)"), 1, word_count.cast("int")), ""
    )
    text = when(word_count < col("size"), truncated_text).otherwise(col("text"))
    return exploded.withColumns({"text": text, "size": word_count}).drop("taken")


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight_col: str,
    max_group_rows: int,
) -> DataFrame:
    """Allocate each group's ``seats`` to its rows by weight, using the Sainte-Laguë method.

    Seats go to the highest quotients, which are each row's weight divided by 1, 3, 5 and so on,
    with ties going to the smaller id. Seats are not enumerated individually: rounding is off by at
    most half a seat per row, so all but about one seat per row are guaranteed and only the rest are
    ranked.

    Args:
        df: One row per group and id, with its weight and the group's total ``seats``.
        max_group_rows: An upper bound on the number of rows in any group.

    Returns:
        The input rows with their allocated seats in ``won``. A group with zero weight gets none.
    """
    totals = {"_votes": F.sum(weight_col), "_parties": count("*")}
    with_group_totals = with_totals(df, group_cols, totals, max_group_rows)

    def build_quota_sql(seats_sql: str) -> str:
        return f"if(_votes > 0, floor(greatest({seats_sql}, 0) * ({weight_col} / _votes) + 0.5), 0)"

    with_min_seats = with_group_totals.withColumn(
        "_sure", expr(build_quota_sql("seats - _parties / 2 - 1"))
    )
    with_min_seats = with_totals(
        with_min_seats, group_cols, {"_given": F.sum("_sure")}, max_group_rows
    )
    candidate_seat = explode(
        expr(f"sequence(_sure, {build_quota_sql('seats + _parties / 2')})")
    )
    order_by = [expr(f"{weight_col} / (2 * _seat + 1)").desc(), id_col]
    ranked = rank_within(
        with_min_seats.withColumn("_seat", candidate_seat),
        group_cols,
        order_by,
        "_rank",
        3 * max_group_rows + 1,
    )
    allocated_seats = expr(
        "min(_sure) + count_if(_votes > 0 AND _rank <= seats - _given)"
    )
    return ranked.groupBy(*df.columns).agg(allocated_seats.alias("won"))


def _compute_source_targets(
    sources: MaterializedFrame, weights: Weights, share: float, max_epochs: int
) -> MaterializedFrame:
    """Compute each source's ``target`` by water-filling: min(weight * scale factor, cap).

    Sources are sorted by the order in which they reach their caps. The shared scale factor is the
    maximum, over sources, of remaining words / remaining weight if all earlier sources were capped.
    """
    if isinstance(weights, Mapping):
        source_keys = lit(
            ["1" if source is None else f"0{source}" for source in weights]
        )
        weight_map = map_from_arrays(
            source_keys, lit([float(value) for value in weights.values()])
        )
        weighted = sources.frame.withColumn(
            "weight", coalesce(weight_map[col("name")], lit(0.0))
        )
    else:
        weight = lit([float(value) for value in weights])[
            (col("place") - 1) % len(weights)
        ]
        weighted = rank_within(sources.frame, [], ["name"], "place", sources.rows)
        weighted = weighted.withColumn("weight", weight)
    weighted = store(weighted, words=F.sum("source_size"), weight=F.sum("weight"))

    cap = col("source_size") * max_epochs
    sums = {"caps_before": cap, "weight_before": col("weight")}
    order_by = [cap / col("weight"), "name"]
    with_prefix_sums = look_back(
        weighted.frame.where("weight > 0"),
        [],
        order_by,
        sums=sums,
        max_rows=sources.rows,
    )
    remaining_words = share * (weighted.metrics["words"] or 0) - col("caps_before")
    remaining_weight = greatest(
        (weighted.metrics["weight"] or 0) - col("weight_before"), "weight"
    )
    scale_factor = (
        with_prefix_sums.agg(F.max(remaining_words / remaining_weight)).collect()[0][0]
        or 0.0
    )
    target = least(cap.cast("double"), scale_factor * col("weight"))
    return store(weighted.frame.withColumn("target", target), words=F.sum("target"))
