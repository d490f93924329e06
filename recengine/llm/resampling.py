"""Draw the documents of a corpus that look most like a target text collection.

Importance resampling over hashed words: each run of words falls into a bucket by its checksum. A
bucket's gain is the logarithm of how much more frequent it is in the target than in the corpus. A
document's weight is the mean gain of its features. Gumbel noise is added, so that taking the highest
scores is a random draw by weight, without putting documents back.

Words come from the tokenizers library, whose pre-tokenisers need no training: one that splits by a
pattern returns each word with its place. Texts are split once. Their buckets are kept as a table, from
which the corpus is counted and the documents are weighed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from recengine.llm.text import pieces
from recengine.session import run_folder

BUCKETS = 10000

# What lies between words: all of ASCII but digits and lower-case letters.
BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Longer texts are split in several goes, each ending between words.
SPLIT_BYTES = 1 << 18

_FEATURES = "doc_id long, n_words long, buckets array<int>"


def _stretches(text: bytes) -> Iterator[bytes]:
    """The text in parts of ``SPLIT_BYTES`` or a little more, none ending within a word."""
    between, start = re.compile(f"[{BETWEEN}]".encode()), 0
    while start < len(text):
        border = between.search(text, start + SPLIT_BYTES)
        stop = border.end() if border else len(text)
        yield text[start:stop]
        start = stop


def word_buckets(text: str, splitter: pre_tokenizers.PreTokenizer, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """The number of words, and the bucket of each run of one to ``longest`` words joined by a space."""
    words = []
    # One character per byte, so that places in it are places in the bytes; lower() changes ASCII alone.
    for part in _stretches(text.encode().lower()):
        words += [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part.decode("latin-1"))]
    found = [crc32(word) % buckets for word in words]
    if longest > 1:
        spaced = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        starts = np.append(0, ends[:-1] + 1).tolist()
        for length in range(2, longest + 1):
            found += [crc32(spaced[a:b]) % buckets for a, b in zip(starts, ends[length - 1 :].tolist())]
    return len(words), found


def _features(longest: int, buckets: int):
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(f"[^{BETWEEN}]+"), "removed", invert=True)
        for piece in pieces(batches, "text"):
            counts, lists = zip(*(word_buckets(text or "", splitter, longest, buckets) for text in piece.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "n_words", "buckets"]
            )

    return features


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; one number per bucket reaches the driver."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus.

    Each bucket counts once more than it occurs, so that none has a share of zero.
    """
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [math.floor(1000 * math.log(((t + 1) * all_corpus) / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("buckets")
            sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
            sums = np.append(0, np.cumsum(gains[column.flatten().to_numpy()]))
            ends = np.cumsum(sizes)
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes), pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return weigh


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``shortest`` words, likelier ones like ``target``.

    Features are runs of one to ``longest`` words. Returns each row of ``documents`` as doc_id,
    n_features, weight, score and rank. Ranks count from 1, highest scores first and ties by doc_id;
    documents that aren't drawn have none. Null and empty texts have no features and weigh 0. Rows
    that repeat a doc_id are drawn each on its own, with the same noise; rows without one are never
    drawn. The same ``seed`` gives the same draw. With an empty target, all that is frequent in the
    corpus counts against a document.
    """
    cut = _features(longest, buckets)
    path = run_folder(documents.sparkSession, "word-buckets")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _FEATURES).write.parquet(path)
    features = documents.sparkSession.read.parquet(path)
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(cut, _FEATURES)
    gains = bucket_gains(_counts(features, buckets), _counts(wanted, buckets))

    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = (
        features.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise)
        .withColumn("takes_part", (F.col("n_words") >= shortest) & F.col("doc_id").isNotNull())
    )
    # Scores are whole numbers of some thousands, so their counts are a small table however many documents there are.
    per_score = scored.where("takes_part").groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = per_score.select(
        "score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"), F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("drawn")
    )
    equal = Window.partitionBy("score", "takes_part").orderBy("doc_id", "n_features", "weight")
    rank = F.col("before") + F.row_number().over(equal)
    return scored.join(places, "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("takes_part") & (rank <= F.col("drawn")), rank).cast("long").alias("rank")
    )
