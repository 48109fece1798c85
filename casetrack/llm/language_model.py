"""A distributed n-gram language model, trained on a full corpus and never loaded on one machine.

N-grams are sharded by their first word, and each shard is stored as a trie file. N-grams that start
with a frequent word or phrase are also sharded by the next word, to keep shard sizes balanced. No
n-gram is pruned. For scoring, each block of documents sends n-gram lookups to the shards that own
them and aggregates the responses.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from casetrack.llm.frames import checkpoint, select_id_and_text, sort_deterministically
from casetrack.llm.ngram_shards import (
    ShardLayout,
    ModelSummary,
    aggregate_scores,
    answer,
    ask,
    build_shard,
    count_contexts,
    count_words,
    send_counts,
)
from casetrack.llm.parcels import PAYLOAD_SCHEMA
from casetrack.session import get_shuffle_partitions
from casetrack.sources.files import HadoopFiles

ORDER = 3
DISCOUNT = 0.9
SHARD_TOKENS = 1 << 20
NUM_WAVES = 4
# A context is split across shards if its count exceeds this fraction of one shard's tokens.
SPLIT_THRESHOLD_RATIO = 1 / 8
# Split at most this many top contexts per length. Limits broadcast size without affecting results.
MAX_SPLIT_CONTEXTS = 1 << 20


def train_language_model(
    documents: DataFrame,
    path: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
) -> "LanguageModel":
    """Train on all texts and save the model to a new directory accessible to all executors.

    A null or empty text counts as one end token, and duplicate rows are each counted. Empty input
    gives an empty vocabulary. `shard_tokens` limits per-task memory and does not affect scores.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be 2 or more, and the discount between 0 and 1"
        )
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text")
    word_counts = checkpoint(
        _sum_counts(texts.mapInArrow(count_words, "context bigint, count bigint"))
    )
    num_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    summary = ModelSummary(
        order,
        discount,
        max(1, math.ceil(num_tokens / shard_tokens)),
        num_tokens,
        vocab_size,
    )
    split_contexts = _find_frequent_contexts(
        texts, word_counts, summary, shard_tokens * SPLIT_THRESHOLD_RATIO
    )
    layout = ShardLayout(summary, split_contexts)
    files = HadoopFiles(spark, path)
    trie_dir = f"{files.uri(path)}/tries"

    def build_trie(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield build_shard(layout, trie_dir, key[0].as_py(), batches)

    schema = "part int, file string, context array<bigint>, successors array<bigint>"
    shards = checkpoint(
        texts.mapInArrow(partial(send_counts, layout), PAYLOAD_SCHEMA)
        .repartitionById(summary.shards, "part")
        .groupBy("part")
        .applyInArrow(build_trie, schema)
    )
    shards.select("part", "file").write.parquet(f"{path}/shards")
    successor_counts = (
        shards.select(inline(arrays_zip("context", "successors")))
        .union(split_contexts.select("parent", lit(1)))
        .groupBy("context")
        .agg(F.sum("successors").alias("successors"))
    )
    split_contexts.drop("parent").join(successor_counts, "context").write.parquet(
        f"{path}/split_contexts"
    )
    files.create_text(path, "model.json", json.dumps(asdict(summary)))
    return LanguageModel(spark, path)


class LanguageModel:
    """A trained n-gram language model loaded from a directory."""

    def __init__(self, spark: SparkSession, path: str):
        files = HadoopFiles(spark, path)
        self.summary = ModelSummary(**json.loads(files.read_text(f"{path}/model.json")))
        self._layout = ShardLayout(
            self.summary, spark.read.parquet(f"{path}/split_contexts")
        )
        self._shards = spark.read.parquet(f"{path}/shards")
        self._tries = f"{files.uri(path)}/tries"

    def score(self, documents: DataFrame, waves: int = NUM_WAVES) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two full-text log10 probabilities per row.

        `score` uses the full model. `base_score` uses its unigram level, with add-0.5 smoothing
        over the vocabulary plus one unknown word. A null or empty text is scored as a single end
        token. Duplicate rows and null ids each produce an output row, empty input gives empty
        output, and other columns are ignored.

        Lookup requests use several times more disk than the source texts, so all documents are
        scored in `waves` sequential passes, each releasing its shuffle files for the next.
        """
        texts = select_id_and_text(documents)
        wave_id = pmod(xxhash64("doc_id"), lit(waves))
        wave_scores = (
            checkpoint(self._score(texts.where(wave_id == i))) for i in range(waves)
        )
        return reduce(DataFrame.union, wave_scores)

    def _score(self, texts: DataFrame) -> DataFrame:
        layout = self._layout
        schema = f"{PAYLOAD_SCHEMA}, block bigint, doc_ids array<bigint>, lengths array<bigint>"
        return (
            sort_deterministically(texts)
            .mapInArrow(partial(ask, layout), schema)
            .join(self._shards, "part", "left")
            .hint("rebalance", "part")
            # Rebalancing splits hot shards but creates more tasks than needed, so coalesce.
            .coalesce(get_shuffle_partitions(texts.sparkSession))
            .sortWithinPartitions("part")
            .mapInArrow(partial(answer, layout, self._tries), schema)
            .groupBy("block")
            .applyInArrow(
                lambda responses: aggregate_scores(layout, responses),
                "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
            )
        )


def _find_frequent_contexts(
    texts: DataFrame, word_counts: DataFrame, summary: ModelSummary, threshold: float
) -> DataFrame:
    """Return each frequent `context`, its exact `count` and its `parent` (one word shorter)."""

    def select_frequent(counts: DataFrame) -> DataFrame:
        sorted_counts = counts.where(col("count") > threshold).orderBy(
            desc("count"), "context"
        )
        return checkpoint(sorted_counts.limit(MAX_SPLIT_CONTEXTS))

    contexts = select_frequent(word_counts).withColumn(
        "parent", lit(None).cast("bigint")
    )
    for length in range(2, summary.order):
        count_fn = partial(count_contexts, ShardLayout(summary, contexts), length)
        contexts = contexts.unionByName(
            select_frequent(_sum_counts(texts.mapInArrow(count_fn, contexts.schema)))
        )
    return contexts


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )
