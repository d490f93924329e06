"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm.hard_negatives import hard_negatives, labelled_vectors
from recengine.llm.leaks import find_leaks
from recengine.llm.mixing import take_documents
from recengine.llm.near_duplicates import near_duplicate_groups
from recengine.llm.quality import score, train
from recengine.llm.repeated_chunks import remove_repeated_passages
from recengine.llm.repeated_substrings import remove_repeated_substrings
from recengine.llm.resampling import resample
from recengine.llm.shared_encoding import decode_documents, encode_documents
from recengine.llm.similar_lines import distinct_lines
from recengine.llm.token_counts import count_tokens, read_vocabulary
from recengine.llm.token_files import read_documents, write_tokens
from recengine.llm.vector_search import top_k, whole_numbers
from recengine.session import run_folder

# Documents that score less count as bad: a text is given up only when that is likely.
QUALITY_BAR = 0.3

# The files in TOKENIZER_DIR that texts are encoded with: for token files and counts, and for exact round trips.
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(cut: DataFrame) -> DataFrame:
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the 100-byte strings that occurred earlier in the corpus."""
    return _digest(remove_repeated_substrings(_table(spark, folder, "documents")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that their sources share the words 5 : 2 : 1, none more than tripled."""
    taken = take_documents(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = whole_numbers(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def held_out() -> Column:
    """Whether a document's label is kept from training, to measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the labels that aren't held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score(documents, train(documents.join(labels, "doc_id").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles, and keep one of each group."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the lines of each document that no earlier line resembles but for two bytes or a few words."""
    return distinct_lines(_table(spark, folder, "documents"), edits=2)


def _tokenizer(name: str = TOKENIZER) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the passages that occurred earlier, found by content-defined chunks."""
    return _digest(remove_repeated_passages(_table(spark, folder, "documents")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count words and word pieces of every document, to plan a token budget."""
    return count_tokens(_table(spark, folder, "documents"), read_vocabulary(_tokenizer()))


def tokenized(documents: DataFrame, order: Column | None = None) -> DataFrame:
    """Write documents as token files in the shared folder, and list them as the files hold them."""
    folder = run_folder(documents.sparkSession, "tokens")
    return read_documents(write_tokens(documents, _tokenizer(), folder, end_id=1, order=order), folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document as token ids in Arrow files and list the documents found in them."""
    return tokenized(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold a benchmark item, with its place in them."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the five nearest rows of the same label, for every hundredth vector.

    Every seventh label is moved on by one first: such wrong labels are what mining has to cope with.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(_table(spark, folder, "embeddings").withColumn("label", moved), "vec_id", "label", "embedding")
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"), positives=5, negatives=5, percent=80)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, likelier those whose words are like the benchmark's."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again, and give checksums of both."""
    definition = _tokenizer(BYTE_TOKENIZER)
    decoded = decode_documents(encode_documents(_table(spark, folder, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
