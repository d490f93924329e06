"""Turn a table of raw documents into token files for training a language model.

Each stage takes the documents that its predecessor kept. Texts of poor quality go first, then all
but one of each group of near copies, then documents that hold benchmark items. Sources are mixed
to their weights by repeating or leaving out documents, and the rest is written as token ids.

Documents may have any columns besides doc_id, text and source; all stages but the last return them as
they are. Null and empty texts are scored like others, have no copies and no leaks, aren't taken by the mix,
and have an end id alone in token files. Rows that repeat a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm import queries
from recengine.llm.leaks import find_leaks
from recengine.llm.mixing import take_documents
from recengine.llm.near_duplicates import near_duplicate_groups
from recengine.llm.quality import score, train
from recengine.session import run_folder


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def keep_good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, takes for bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    texts = documents.select("doc_id", "text")
    weights = train(texts.join(labels, "doc_id").where(~queries.held_out()))
    column = "score"
    while column in documents.columns:
        column += "_"
    return score(documents, weights, column).where(F.col(column) >= queries.QUALITY_BAR).select(documents.columns)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80% of its shingles."""
    return _without(documents, near_duplicate_groups(documents, percent=80).where("not kept"))


def drop_leaked_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(documents, find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat documents, or leave them out, so that the sources share the words by their weights."""
    copies = take_documents(documents).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    # Whole documents in one column, whose names can't clash with others.
    held = documents.select(F.struct("*").alias("document"))
    taken = held.join(copies.where("copies > 0"), F.col("document.doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def write_token_files(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files, in random order, and list the documents in them."""
    return queries.tokenized(documents, order=F.rand(seed=0))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stage's result written and read again."""
    output = run_folder(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{output}/{number}")
        documents = spark.read.parquet(f"{output}/{number}")
    return documents
