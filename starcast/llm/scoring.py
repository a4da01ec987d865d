"""Score documents with an attention model trained on the corpus itself.

Training makes a single pass over all training tokens. Texts are hashed into phases of doubling size, so a larger
corpus has more phases, and each phase is hashed into shards. Each task trains a model replica on one shard, and the
weight deltas are averaged before the next phase starts (McDonald, Hall and Mann, 2010). The early phases are small so
that the replicas learn a shared representation before they can diverge. Only the model, whose size depends on the
vocabulary, is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from starcast.llm.arrays import from_binary, to_binary
from starcast.llm.attention import AttentionModel, ModelShape, train
from starcast.llm.inputs import select_id_and_text, deduplicate_by_id, total
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.tasks import map_chunks, materialize_step
from starcast.llm.unigrams import unigram_scores
from starcast.storage.scratch import materialize

# Weight deltas are summed as integer multiples of this unit, so the result is independent of summation order.
_WEIGHT_DELTA_UNIT = 2.0**-24
_NO_TRAINING_PHASE = -1


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Attributes:
        first_phase_bytes: Approximate maximum text size of the first phase. Each later phase is as large as all
            earlier phases combined.
        shard_tokens: Approximate number of tokens that one task trains on.
        steps: Number of mini-batches per shard.
        boost: Maximum multiplier for the mean weight delta. Averaging many replicas reduces noise, which allows a
            larger update.
    """

    shape: ModelShape = ModelShape()
    first_phase_bytes: int = 500_000
    shard_tokens: int = 4_000_000
    steps: int = 200
    boost: float = 1.5
    learning_rate: float = 0.25
    seed: int = 1


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score all documents.

    Returns one row per document: `held_out`, the columns of `unigram_scores`, `n_subwords` (including the end token),
    and `score`, the model's log10 probability of those tokens. The result does not depend on the order or
    partitioning of the input.

    Null text is treated as empty, so only its end token is scored. Texts are never truncated. A null `held_out` is
    treated as false; without training data, all token ids are equally likely. Document ids are handled as in
    `deduplicate_by_id`, and empty input gives an empty result.
    """

    def compute_scores() -> DataFrame:
        texts = deduplicate_by_id(
            select_id_and_text(
                documents, coalesce(held_out, lit(False)).alias("held_out")
            )
        )
        baseline = materialize(unigram_scores(texts, texts.filter(~col("held_out"))))
        tokens = _tokenize_texts(texts, tokenizer, settings)
        return baseline.join(
            _score_tokens(tokens, _fit(tokens, tokenizer.size + 1, settings)), "doc_id"
        )

    columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return materialize_step(documents.sparkSession, compute_scores).select(columns)


def _decode_token_ids(
    column: pa.Array | pa.ChunkedArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(column, np.min_scalar_type(end_id))


def _tokenize_texts(
    texts: DataFrame, tokenizer: SubwordTokenizer, settings: TrainingSettings
) -> DataFrame:
    """Tokenize each text into `ids` and materialize the result, partitioned by training `phase`."""

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = tokenizer.encode(chunk["text"], end_id=tokenizer.size)
        packed = to_binary(ids.astype(np.min_scalar_type(tokenizer.size)), offsets)
        return (
            chunk.drop_columns("text")
            .append_column("n_subwords", np.diff(offsets))
            .append_column("ids", packed)
        )

    n_bytes = total(texts.filter(~col("held_out")), octet_length("text"))
    n_doublings = (n_bytes // settings.first_phase_bytes).bit_length()
    hash_bucket = pmod(xxhash64(lit(settings.seed), "doc_id"), lit(2**n_doublings))
    phase = sum(
        ((hash_bucket >= 2**exponent).cast("int") for exponent in range(n_doublings)),
        lit(0),
    )
    texts_with_phase = texts.select(
        "doc_id",
        when(col("held_out"), _NO_TRAINING_PHASE).otherwise(phase).alias("phase"),
        "text",
    )
    return materialize(
        map_chunks(
            texts_with_phase,
            encode_chunk,
            "doc_id BIGINT, phase INT, n_subwords BIGINT, ids BINARY",
        ),
        ["phase"],
    )


def _fit(
    tokens: DataFrame, vocab_size: int, settings: TrainingSettings
) -> AttentionModel:
    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            np.bincount(
                _decode_token_ids(batch["ids"], vocab_size - 1)[0], minlength=vocab_size
            )
            for batch in batches
        )
        yield _to_sparse_batch(sum(counts, np.zeros(vocab_size, np.int64)))

    train_df = tokens.filter(col("phase") != _NO_TRAINING_PHASE)
    counts = _sum_sparse_vectors(
        train_df.select("ids").mapInArrow(
            count_token_ids, "slot BIGINT, amount BIGINT"
        ),
        vocab_size,
    )
    model = AttentionModel.untrained(counts, settings.shape, settings.seed)
    for phase, n_tokens in sorted(
        train_df.groupBy("phase").agg(F.sum("n_subwords")).collect()
    ):
        n_shards = math.ceil(n_tokens / settings.shard_tokens)
        model = _train_phase(
            model, train_df.filter(col("phase") == phase), n_shards, settings
        )
    return model


def _train_phase(
    model: AttentionModel, tokens: DataFrame, n_shards: int, settings: TrainingSettings
) -> AttentionModel:
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids, offsets = _decode_token_ids(shard["ids"], broadcast_model.value.end_id)
        seed = (settings.seed + shard["doc_id"][0].as_py()) % (1 << 64)
        delta = train(
            broadcast_model.value,
            ids,
            offsets,
            settings.steps,
            settings.learning_rate,
            seed,
        )
        return pa.table(
            _to_sparse_batch(np.rint(delta / _WEIGHT_DELTA_UNIT).astype(np.int64))
        )

    shard_id = pmod(xxhash64("doc_id"), lit(n_shards)).cast("int").alias("shard")
    shards = (
        tokens.select("doc_id", "ids", shard_id)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )
    total_delta = _sum_sparse_vectors(
        shards.applyInArrow(train_shard, "slot BIGINT, amount BIGINT"), len(model.flat)
    )
    broadcast_model.unpersist()
    scale = settings.boost - (settings.boost - 1) / n_shards
    return replace(
        model,
        flat=(model.flat + total_delta * _WEIGHT_DELTA_UNIT * scale / n_shards).astype(
            np.float32
        ),
    )


def _score_tokens(tokens: DataFrame, model: AttentionModel) -> DataFrame:
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = _decode_token_ids(chunk["ids"], broadcast_model.value.end_id)
        scores = np.add.reduceat(
            broadcast_model.value.log_probabilities(ids, offsets), offsets[:-1]
        ) / math.log(10)
        return chunk.drop_columns("ids").append_column("score", scores)

    input_df = tokens.select(
        "doc_id",
        (col("phase") == _NO_TRAINING_PHASE).alias("held_out"),
        "n_subwords",
        "ids",
    )
    return map_chunks(
        input_df,
        score_chunk,
        "doc_id BIGINT, held_out BOOLEAN, n_subwords BIGINT, score DOUBLE",
        column="ids",
    )


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"slot": indices, "amount": vector[indices]})


def _sum_sparse_vectors(sparse_vectors: DataFrame, size: int) -> np.ndarray:
    sums = sparse_vectors.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return vector
