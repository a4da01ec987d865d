"""Build a data mixture that is budgeted in training tokens but delivered as text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from starcast.llm.inputs import select_id_and_text, deduplicate_by_id
from starcast.llm.mixing import Mixture, mix_documents
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.tasks import map_chunks
from starcast.storage.scratch import materialize


def mix_subwords(
    documents: DataFrame, mixture: Mixture, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Run `mix_documents` on subword token counts, including the end token added by packing, and add `kept_chars`.

    `kept_chars` is null for untruncated texts. For the last document of a mixture leaf, it is the length of the prefix
    with `n_taken` tokens, so truncated texts meet the budgets when re-tokenized. A leaf falls short by a token or two
    only if no character boundary gives the exact count. Texts with no tokens are never sampled; all other behaviour
    matches `mix_documents`.
    """

    def count_tokens(chunk: pa.RecordBatch) -> pa.RecordBatch:
        n_tokens = tokenizer.count(chunk["text"])
        return chunk.drop_columns("text").append_column(
            "n_ids", n_tokens + (n_tokens > 0)
        )

    def compute_prefix_lengths(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["n_taken"].to_pylist()
        )
        lengths = [
            tokenizer.prefix_length(text.decode(errors="replace"), n_taken - 1)
            for text, n_taken in rows
        ]
        return chunk.select(["doc_id", "epoch"]).append_column(
            "kept_chars", np.array(lengths, np.int32)
        )

    texts = deduplicate_by_id(
        select_id_and_text(
            documents, *(col(name).cast("string") for name in ("lang", "source"))
        )
    )
    token_counts = map_chunks(
        texts, count_tokens, "doc_id BIGINT, lang STRING, source STRING, n_ids BIGINT"
    )
    samples = mix_documents(token_counts, mixture, tokens=col("n_ids"))
    # Safe to broadcast: each leaf truncates at most one document, and `mix_documents` bounds the number of leaves.
    texts_to_truncate = texts.join(
        broadcast(
            samples.filter("n_taken < n_tokens").select("doc_id", "epoch", "n_taken")
        ),
        "doc_id",
    )
    prefix_lengths = materialize(
        map_chunks(
            texts_to_truncate,
            compute_prefix_lengths,
            "doc_id BIGINT, epoch INT, kept_chars INT",
        )
    )
    return samples.join(broadcast(prefix_lengths), ["doc_id", "epoch"], "left")
