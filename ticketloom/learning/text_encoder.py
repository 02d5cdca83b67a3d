"""Distil a text encoder from the stored embeddings of a teacher model that is no longer available.

A text's embedding is the sum of its subword vectors, which are fitted to the teacher embeddings
with a ranking loss. Translations, synonyms and misspellings end up close wherever they are close
for the teacher. Training uses iterative parameter mixing: in each round, every shard updates a
local copy of the vectors it uses, and Spark averages the copies (McDonald, Hall and Mann 2010).

A sum of subword vectors cannot capture defect-specific detail, so its cosine similarity to the
teacher embedding plateaus near 0.8. ``anchor_embeddings`` recovers that detail from stored tickets
that the encoder scores as near duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
    zip_with,
)

from ticketloom.encoders import EncodeFn, Encoder
from ticketloom.errors import AuditFailed, InvalidInput
from ticketloom.functions.text import null_to_empty
from ticketloom.functions.vectors import fingerprint, unit_vector
from ticketloom.kernels.batches import (
    matrix_to_lists,
    lists_to_matrix,
    run_starts,
    normalize_rows,
    rebatch_by_key,
)
from ticketloom.kernels.ranking import run_adagrad
from ticketloom.learning.subwords import ANY_TEXT, LETTERS, PLAIN, extract_subwords
from ticketloom.operators.embedding import embed
from ticketloom.runtime import (
    lookup,
    materialize,
    spill,
    repartition_for_compute,
    get_vector_dimension,
)
from ticketloom.similarity.search import nearest
from ticketloom.similarity.tiles import build_group_tiling

log = logging.getLogger(__name__)

# Encoding is cheap per text, so use large batches to amortize the overhead.
BATCH_SIZE = 2048

_SHARD_ROWS = 2048
# A word has many character n-grams, so each is down-weighted. Word dropout forces them to learn.
_LETTERS_SCALE, _HIDDEN_WORDS = 0.3, 0.3
# The similarity at which an anchor ticket has the same weight as the text's own embedding,
# and the increase in similarity that doubles its weight.
_SAME_READING, _DOUBLING = 0.9, 1 / 60
_NUM_ANCHORS = 8


@dataclass(frozen=True)
class SubwordEncoder(Encoder):
    """An encoder with one row in ``vectors`` for each subword in the vocabulary ``parts``."""

    parts: pa.Array
    vectors: np.ndarray

    @classmethod
    def make(cls, name: str, parts: pa.Array, vectors: np.ndarray) -> SubwordEncoder:
        """Create an encoder that sums the vectors of a text's in-vocabulary subwords."""

        def load() -> EncodeFn:
            def encode(texts: Sequence[str]) -> np.ndarray:
                subword_ids = _to_subword_ids(texts, parts)
                return np.array(
                    [vectors[ids.values.to_numpy()].sum(axis=0) for ids in subword_ids]
                )

            return encode

        return cls(name, vectors.shape[1], load, parts, vectors)

    @classmethod
    def of(cls, df: DataFrame) -> SubwordEncoder:
        """Load an encoder from a DataFrame produced by ``table``."""
        table = df.toArrow()
        if not table.num_rows:
            raise InvalidInput("the table of word vectors is empty")
        vectors = lists_to_matrix(table["vector"]).astype(np.float32)
        return cls.make(
            table["encoder"][0].as_py(), table["part"].combine_chunks(), vectors
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per subword (``part``), with its ``vector`` and the ``encoder`` name."""
        rows = pa.table({"part": self.parts, "vector": matrix_to_lists(self.vectors)})
        return spark.createDataFrame(rows).withColumn("encoder", lit(self.name))

    def understood(self, rows: DataFrame) -> DataFrame:
        """Flag each ``id`` whose ``summary`` contains an in-vocabulary word, ignoring accents."""
        unaccented_words = self.parts.filter(pc.starts_with(self.parts, PLAIN))

        @arrow_udf("boolean")
        def has_known_word(texts: pa.Array) -> pa.Array:
            return pc.greater(
                _to_subword_ids(texts.to_pylist(), unaccented_words).value_lengths(), 0
            )

        return rows.select("id", has_known_word("summary").alias("understood"))


def distil_encoder(
    examples: DataFrame,
    max_bytes: int = 2**26,
    tolerance: float = 0.004,
    max_rounds: int = 30,
) -> SubwordEncoder:
    """Train an encoder on all rows, each with a ``summary`` and a valid ``embedding``.

    The encoder name ends in a digest of the training data, to distinguish different models.

    Args:
        max_bytes: Size limit for the vectors, which are broadcast to every task. The most frequent
            subwords are kept, and subwords that occur in only one example are always dropped.
        tolerance: Training stops once a round improves the mean loss by less than this.

    Raises:
        AuditFailed: If training does not converge within ``max_rounds``.
    """
    input_df = examples.select(null_to_empty("summary").alias("summary"), "embedding")
    input_df = input_df.withColumn("text", fingerprint("summary", "embedding"))
    texts = spill(
        repartition_for_compute(input_df, "text").dropDuplicates(["text"]),
        digest=bit_xor(xxhash64("text")),
        dimension=F.max(size("embedding")),
    )
    dimension = texts.metrics["dimension"] or get_vector_dimension(
        examples.sparkSession
    )
    name = f"LEARNED-WORDS-{dimension}-{(texts.metrics['digest'] or 0) % 2**32:08X}"
    if not texts.rows:
        return SubwordEncoder.make(
            name, pa.array([ANY_TEXT]), np.ones((1, dimension), np.float32)
        )

    vocab = _build_vocabulary(texts.frame, max_bytes // (4 * dimension))
    to_ids_udf = arrow_udf(
        lambda batch: _to_subword_ids(batch.to_pylist(), vocab), "array<int>"
    )
    sharded_df = _repartition_by_shard(texts.frame, -(-texts.rows // _SHARD_ROWS))
    tokenized_df = sharded_df.select(
        "shard", "embedding", to_ids_udf("summary").alias("parts")
    )
    shards = materialize(tokenized_df).frame

    is_ngram = pc.starts_with(vocab, LETTERS).to_numpy(zero_copy_only=False)
    scale = np.where(is_ngram, _LETTERS_SCALE, 1)
    dropout = np.where(is_ngram, 0, _HIDDEN_WORDS)
    dropout[0] = 0
    state = np.zeros((len(vocab), dimension + 1), np.float32)
    prev_loss = inf
    for round_idx in range(max_rounds):
        loss = _train_round(shards, state, scale, dropout, round_idx) / texts.rows
        log.info("the loss after round %d is %.4f", round_idx + 1, loss)
        if prev_loss - loss < tolerance:
            vectors = (state[:, :-1] * scale[:, None]).astype(np.float32)
            return SubwordEncoder.make(name, vocab, vectors)
        prev_loss = loss
    raise AuditFailed(f"the word vectors have not settled after {max_rounds} rounds")


def anchor_embeddings(
    items: DataFrame,
    reference_df: DataFrame,
    group: Sequence[str],
    encoder: SubwordEncoder,
) -> DataFrame:
    """Shift learned embeddings towards the teacher embeddings of near duplicates in the same group.

    This lets a text about a known defect be compared using the standard similarity threshold. An
    embedding with no similar reference row keeps its direction.

    Args:
        items: Materialized items whose ``features`` were produced by ``encoder``.
        reference_df: Items with their teacher ``features`` and their ``summary``.
    """
    encoded_df = embed(
        reference_df.select(*group, "id", "summary"), encoder, BATCH_SIZE
    )
    encoded_df = materialize(
        encoded_df.selectExpr(*group, "id", "embedding AS features", "'' AS key")
    ).frame
    weight = F.pow(lit(2), (col("similarity") - _SAME_READING) / _DOUBLING)
    hits_df = nearest(items, encoded_df, group, _NUM_ANCHORS).withColumn(
        "weight", weight
    )
    hits_df = materialize(hits_df.where("weight > 0.01")).frame
    teacher_df = reference_df.selectExpr("id AS hit_id", "features AS vector")
    anchors_df = (
        hits_df.join(lookup(teacher_df.join(hits_df, "hit_id", "left_semi")), "hit_id")
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(hit_rank, weight, vector))) AS pulls")
        )
    )

    # Normalize after the shuffle, since stored vectors are half the size of their unit vectors.
    def add_weighted_anchor(acc: Column, anchor: Column) -> Column:
        return zip_with(
            acc, unit_vector(anchor["vector"]), lambda x, y: x + anchor["weight"] * y
        )

    weighted_sum = aggregate(
        "pulls", col("features").cast("array<double>"), add_weighted_anchor
    )
    anchored_df = items.join(anchors_df, "id", "left").withColumn(
        "pulled", weighted_sum
    )
    features = coalesce(unit_vector("pulled").cast("array<float>"), "features")
    return anchored_df.withColumn("features", features).select(*items.columns)


def _to_subword_ids(texts: Sequence[str], parts: pa.Array) -> pa.ListArray:
    """Map each text's subwords to indices in ``parts``, dropping out-of-vocabulary subwords."""
    subwords = pa.array(extract_subwords(texts), pa.list_(pa.string()))
    ids = pc.index_in(subwords.values, parts)
    valid_offsets = np.append(
        0, np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False))
    )
    return pa.ListArray.from_arrays(
        valid_offsets[subwords.offsets].astype(np.int32), ids.drop_null()
    )


def _build_vocabulary(texts: DataFrame, max_size: int) -> pa.Array:
    """Return ``ANY_TEXT``, then the most frequent subwords. Ties are kept or dropped together."""

    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subwords = pa.array(
                extract_subwords(batch["summary"].to_pylist()), pa.list_(pa.string())
            )
            yield pa.record_batch(
                subwords.values.value_counts().flatten(), ["part", "uses"]
            )

    counts = texts.select("summary").mapInArrow(
        count_subwords, "part string, uses long"
    )
    counts = counts.where(col("part") != ANY_TEXT).groupBy("part")
    counts = materialize(counts.agg(F.sum("uses").alias("uses")).where("uses > 1"))
    min_count = 0
    if counts.rows >= max_size:
        histogram = (
            counts.frame.groupBy("uses")
            .count()
            .toArrow()
            .sort_by([("uses", "descending")])
        )
        min_count = (
            histogram["uses"][
                int(np.searchsorted(np.cumsum(histogram["count"]), max_size))
            ].as_py()
            + 1
        )
    vocab = counts.frame.where(col("uses") >= min_count).select("part").toArrow()
    return pa.concat_arrays(
        [pa.array([ANY_TEXT]), *vocab.sort_by("part")["part"].chunks]
    )


def _repartition_by_shard(examples: DataFrame, num_shards: int) -> DataFrame:
    """Distribute shards evenly, and sort each so its row order is independent of partitioning."""
    spark = examples.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_shards, cores * -(-shuffle_partitions // cores))
    examples = examples.withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
    sharded_df = examples.repartitionById(
        num_tasks, expr(f"int(shard * {num_tasks} div {num_shards})")
    )
    return sharded_df.sortWithinPartitions("shard", "text")


def _train_round(
    shards: DataFrame,
    state: np.ndarray,
    scale: np.ndarray,
    dropout: np.ndarray,
    number: int,
) -> float:
    """Update each ``state`` row by the mean delta of the shards using it, and return the total loss.

    Each task sums the deltas of its shards and shuffles one row per subword, plus one for the loss.
    That is almost a full copy of the model, so only one task runs per core regardless of data size.
    """
    broadcast_params = shards.sparkSession.sparkContext.broadcast(
        (state, scale, dropout)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_state, scales, dropout_rates = broadcast_params.value
        deltas = np.zeros(
            (len(initial_state) + 1, initial_state.shape[1] + 1), np.float32
        )
        for table in rebatch_by_key(batches, ["shard"]):
            starts = run_starts(table["shard"].to_numpy())
            for rows in map(
                table.slice, starts, np.diff(starts, append=table.num_rows)
            ):
                vocab_ids, local_ids = np.unique(
                    pc.list_flatten(rows["parts"]), return_inverse=True
                )
                offsets = np.append(0, np.cumsum(pc.list_value_length(rows["parts"])))
                targets = normalize_rows(lists_to_matrix(rows["embedding"])).astype(
                    np.float32
                )
                local_state = initial_state[vocab_ids]
                rng = np.random.default_rng([number, rows["shard"][0].as_py()])
                deltas[-1] += run_adagrad(
                    local_state,
                    scales[vocab_ids],
                    dropout_rates[vocab_ids],
                    local_ids,
                    offsets,
                    targets,
                    rng,
                )
                deltas[vocab_ids] += np.pad(
                    local_state - initial_state[vocab_ids],
                    ((0, 0), (0, 1)),
                    constant_values=1,
                )
        updated_ids = np.flatnonzero(deltas[:, -1])
        yield pa.record_batch(
            {"part": updated_ids, "step": matrix_to_lists(deltas[updated_ids])}
        )

    def sum_deltas(table: pa.Table, group_ids: np.ndarray) -> Iterator[dict]:
        sums = np.add.reduceat(
            lists_to_matrix(table["step"]), run_starts(group_ids)
        ).astype(np.float32)
        yield {
            "part": table["part"].take(run_starts(group_ids)),
            "step": matrix_to_lists(sums),
        }

    cores = shards.sparkSession.sparkContext.defaultParallelism
    deltas_df = shards.coalesce(cores).mapInArrow(
        train_partition, "part bigint, step array<float>"
    )
    summed_df = build_group_tiling(deltas_df, ["part"]).run(
        sum_deltas, "step array<float>", ["part"], order=[]
    )
    total = np.zeros((len(state) + 1, state.shape[1] + 1), np.float32)
    collected = summed_df.toArrow()
    broadcast_params.destroy()
    total[collected["part"].to_numpy()] = lists_to_matrix(collected["step"])
    state += total[:-1, :-1] / np.maximum(total[:-1, -1:], 1)
    return float(total[-1, 0])
