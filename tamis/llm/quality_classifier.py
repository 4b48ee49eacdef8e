"""Byte-level quality classifier that needs no tokenizer and works for any language.

The ``byte_network`` model is trained on the full texts of a bounded sample of labelled documents. In each round, tasks
train model replicas on their shards of the sample, and Spark averages the weights. For inference, the few thousand
weights are serialized with the tasks, which score every text in full without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tamis.functions.names import column
from tamis.llm.arrays import sizes_to_offsets
from tamis.llm.byte_network import ByteNetwork, run_training_steps
from tamis.llm.corpus import (
    select_keyed_texts,
    limit_arrow_batch_size,
    materialize,
    downsample_by_hash,
)
from tamis.llm.words import block_slices, to_utf8_bytes
from tamis.runtime import observe_metrics

_FEWEST_SHARES, _SHARE_BYTES = 8, 32 << 20
_N_ROUNDS = 5


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8192,
    n_steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on the binary column ``label`` of ``labels``, joined on ``doc_id``. Text is the only feature.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Every round trains on every chunk
    of each sampled document, and no text is collected to the driver.

    Null ids, null labels and labels with no matching document are ignored. Duplicate ids become one example with the
    mean label. If there are no examples, the network scores every text 0.5.
    """
    texts = select_keyed_texts(docs).select("doc_id", "text")
    labelled = materialize(
        labels.groupBy("doc_id")
        .agg(avg(column(label).cast("double")).alias("label"))
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sample_hash = xxhash64("doc_id", lit(seed))
    sampled = (
        downsample_by_hash(labelled, sample_hash, labelled.count(), max_examples)
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    examples, get_metrics = observe_metrics(
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text")),
        n_bytes=F.sum(octet_length("text")),
    )
    examples = materialize(examples)
    n_bytes = get_metrics()["n_bytes"]
    network = ByteNetwork.untrained(seed)
    if n_bytes is None:
        return network
    n_shards = max(_FEWEST_SHARES, n_bytes // _SHARE_BYTES)
    steps_per_round = -(-n_steps // _N_ROUNDS)
    for start_step in range(0, n_steps, steps_per_round or 1):
        sharded = examples.withColumn(
            "share", pmod(xxhash64("doc_id", lit(start_step)), n_shards).cast("int")
        )
        steps = range(start_step, min(start_step + steps_per_round, n_steps))
        network = _training_round(
            sharded.repartitionById(n_shards, "share"), network, steps, n_steps, seed
        )
    return network


def with_quality_score(
    docs: DataFrame, network: ByteNetwork, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with the probability that each text has label 1.

    Rows are scored independently on their full text, regardless of length or id. Null text is treated as empty, and
    empty input returns no rows.
    """

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    network.probabilities(to_utf8_bytes(texts[block]))
                    for block in block_slices(texts)
                ]
            )
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(name, quality_score(col("text").cast("string")))


def _training_round(
    examples: DataFrame, network: ByteNetwork, steps: range, n_steps: int, seed: int
) -> ByteNetwork:
    """Train one replica per shard (the ``share`` column) and return their average, weighted by example count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        trained = run_training_steps(
            network,
            to_utf8_bytes(shard["text"]),
            shard["label"].to_numpy(),
            steps,
            n_steps,
            seed,
        )
        weights = np.concatenate([param.ravel() for param in trained], dtype=np.float64)
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "weight": weights,
                "n": np.full(len(weights), len(shard)),
            }
        )

    shard_weights = examples.groupBy("share").applyInArrow(
        train_shard, "place bigint, weight double, n bigint"
    )
    mean_weights = shard_weights.groupBy("place").agg(
        (F.sum(col("weight") * col("n")) / F.sum("n")).alias("weight")
    )
    weights = (
        mean_weights.toArrow().sort_by("place")["weight"].to_numpy().astype(np.float32)
    )
    flat_params = np.split(
        weights, sizes_to_offsets([param.size for param in network])[1:-1]
    )
    return ByteNetwork(
        *(new.reshape(old.shape) for new, old in zip(flat_params, network))
    )
