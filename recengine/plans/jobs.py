"""End-to-end jobs: each takes its inputs, output locations and table names as parameters."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.operators import als as A
from recengine.operators import classifier as C
from recengine.operators.factors import FactorModel
from recengine.operators.recommendations import enrich_with_category
from recengine.operators.splits import ordered_split, persisted_split
from recengine.operators.topk import top_products_per_user, top_users_per_product
from recengine.session import shared_folder
from recengine.sinks.catalog import replace_table
from recengine.sinks.files import read_csv, write_by_category, write_csv
from recengine.sources.categories import is_category_line, scan_categories
from recengine.sources.exports import (
    check_result_lines,
    count_rejected_result_lines,
    parse_result_lines,
    read_export_lines,
)
from recengine.sources.rating_lines import parse_rating_lines_strict, valid_ratings
from recengine.sources.text import read_landed_text

log = logging.getLogger(__name__)


@dataclass
class JobReport:
    """What a job measured along the way (counts and errors), for logs and callers."""

    values: dict = field(default_factory=dict)

    def __setitem__(self, key, value):
        self.values[key] = value
        log.info("%s = %s", key, value)

    def __getitem__(self, key):
        return self.values[key]


def parse_feed(lines: DataFrame, strict: bool) -> DataFrame:
    """Typed ratings of a feed: strict mode fails on the first bad line, drop mode drops bad lines."""
    return parse_rating_lines_strict(lines) if strict else valid_ratings(lines)


def count_dropped(lines: DataFrame, kept: DataFrame, report: JobReport) -> None:
    """Record how many lines were read and dropped; ``kept`` should be persisted (its count is cheap)."""
    total = lines.count()
    report["rating_lines"] = total
    report["invalid_rating_lines"] = total - kept.count()


def recommend_with_categories(
    model: FactorModel, categories: DataFrame, k: int, users_for_products: bool = False
) -> DataFrame:
    """Top-k products per user from a factor model, or users per product, left-joined to the category rows."""
    search = top_users_per_product if users_for_products else top_products_per_user
    return enrich_with_category(search(model.user_factors, model.product_factors, k), categories)


def train_recommend_publish(
    spark: SparkSession,
    rating_lines: DataFrame,
    category_lines: DataFrame,
    output_folder: str,
    table: str,
    strict: bool = False,
    settings: A.AlsSettings = A.PUBLISH_SETTINGS,
    k: int = 1,
    model_path: str | None = None,
    users_for_products: bool = False,
) -> tuple[DataFrame, JobReport]:
    """Parse, split 80/20, fit, evaluate, recommend, enrich and publish.

    Publishes the full result to catalog table ``table`` and one headerless
    CSV folder per non-empty category under ``output_folder``. The result is
    materialised once, so both sinks hold exactly the same rows and a rerun
    replaces them without duplicates. With ``users_for_products`` it holds the
    best users of each product instead.
    """
    shared_folder(spark)
    report = JobReport()
    sided, train, holdout = persisted_split(parse_feed(rating_lines, strict))
    try:
        count_dropped(rating_lines, sided, report)
        model = A.als_fit(train, settings)
        metrics = A.evaluate(model, holdout).first()
        report["test_rows"], report["scored_rows"] = metrics["test_rows"], metrics["scored_rows"]
        report["mse"], report["rmse"] = metrics["mse"], metrics["rmse"]
        factors = FactorModel.from_als(model)
        if model_path:
            factors.save(model_path, overwrite=True)
        published = publish_recommendations(factors, category_lines, k, output_folder, table, users_for_products)
    finally:
        sided.unpersist()
    return published, report


def publish_recommendations(
    model: FactorModel, category_lines: DataFrame, k: int, output_folder: str, table: str, users_for_products: bool = False
) -> DataFrame:
    """Top-k lists with categories, written to a catalog table and to one CSV folder per category."""
    ids = ["product_id", "user_id"] if users_for_products else ["user_id", "product_id"]
    result = recommend_with_categories(model, scan_categories(category_lines), k, users_for_products).select(
        *(F.col(name).cast("int").alias(name) for name in ids),
        "score",
        "rec_rank",
        "category",
        "channel",
    )
    result = result.checkpoint(eager=True)
    published = replace_table(result, table)
    write_by_category(result, output_folder)
    return published


def tune_and_publish(
    spark: SparkSession,
    rating_lines: DataFrame,
    category_lines: DataFrame,
    output_folder: str,
    table: str,
    model_path: str,
    trial_log: str,
    grid: list[A.AlsSettings] = A.TUNING_GRID,
    k: int = 1,
) -> tuple[DataFrame, JobReport]:
    """Fit a parameter grid on a clean feed and publish the recommendations of the best model.

    An invalid line fails the job with its place and text before anything is fitted, logged, saved
    or published. All trials go to ``trial_log`` with their holdout error, and the best model to ``model_path``.
    """
    shared_folder(spark)
    report = JobReport()
    sided, train, holdout = persisted_split(parse_feed(rating_lines, strict=True))
    try:
        report["rating_lines"] = sided.count()
        trials, best = A.tune(train, holdout, grid, trial_log)
        if best is None:
            raise RuntimeError("no trial has a holdout error; nothing is published")
        winner = trials.where("is_best").first()
        report["rank"], report["max_iter"] = winner["rank"], winner["max_iter"]
        report["reg_param"], report["rmse"] = winner["reg_param"], winner["rmse"]
        FactorModel.from_als(best).save(model_path, overwrite=True)
    finally:
        sided.unpersist()
    return publish_recommendations(FactorModel.load(spark, model_path), category_lines, k, output_folder, table), report


def recommend_from_saved_model(
    spark: SparkSession, model_path: str, category_lines: DataFrame, output_folder: str, k: int = 1
) -> DataFrame:
    """Load a saved factor model (a failed load raises), recommend, enrich, write one CSV folder."""
    model = FactorModel.load(spark, model_path)
    result = recommend_with_categories(model, scan_categories(category_lines), k)
    write_csv(result, output_folder)
    return result


def train_save_model(
    spark: SparkSession,
    rating_lines: DataFrame,
    model_path: str,
    overwrite: bool = False,
    settings: A.AlsSettings = A.PUBLISH_SETTINGS,
) -> FactorModel:
    """Fit on the training split of the valid feed and save the factors for later jobs."""
    sided, train, _ = persisted_split(parse_feed(rating_lines, False))
    try:
        model = FactorModel.from_als(A.als_fit(train, settings))
    finally:
        sided.unpersist()
    model.save(model_path, overwrite=overwrite)
    return FactorModel.load(spark, model_path)


def load_result_files(spark: SparkSession, export_lines: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Replace ``table`` with the typed rows of every exported .csv file; returns it and the rejected count."""
    rejected = count_rejected_result_lines(export_lines)
    log.info("rejected result lines: %d", rejected)
    return replace_table(parse_result_lines(export_lines), table), rejected


def load_category_file(spark: SparkSession, category_lines: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with every kept category line, no deduplication and no trimming."""
    return replace_table(scan_categories(category_lines), table)


def export_table_sample(spark: SparkSession, table: DataFrame, folder: str, n: int = 50) -> DataFrame:
    """Write up to ``n`` rows of a table as one headerless CSV file, replacing the folder."""
    sample = table.limit(n)
    write_csv(sample, folder, single_file=True)
    return read_csv(spark, folder, table.schema)


def load_catalog_tables(
    spark: SparkSession, category_folder: str, result_folder: str, category_table: str, result_table: str, sample_folder: str
) -> DataFrame:
    """Load landed category files and exported result files into catalog tables, with an account per file.

    Files are read from all folders below the given ones; of the exported ones, only those named
    ``.csv``. Both tables are replaced, and up to 50 category rows go to ``sample_folder``. Returns
    table_name, file (its path below the folder), loaded_rows and rejected_rows, also for files of which
    nothing loads.
    """
    categories = read_landed_text(spark, category_folder, nested=True)
    results = read_export_lines(spark, result_folder)
    export_table_sample(spark, load_category_file(spark, categories, category_table), sample_folder)
    replace_table(parse_result_lines(results), result_table)

    def account(lines: DataFrame, folder: str, table: str, path: str, loads) -> DataFrame:
        # The session's storage may write the folder in another way, with a scheme or without.
        place = folder.split("://")[-1].removeprefix("file:").strip("/") + "/"
        file = F.substring_index(F.col(path), place, -1)
        return lines.groupBy(F.lit(table.rsplit(".", 1)[-1]).alias("table_name"), file.alias("file")).agg(
            F.count_if(loads).alias("loaded_rows"), F.count_if(~loads).alias("rejected_rows")
        )

    return account(categories, category_folder, category_table, "source_file", is_category_line()).unionByName(
        account(check_result_lines(results), result_folder, result_table, "path", F.col("loads"))
    )


def export_table_roundtrip(spark: SparkSession, table: str, folder: str, copy: str) -> tuple[DataFrame, bool]:
    """Export a whole catalog table as CSV, fill table ``copy`` from the files alone, and compare both.

    Returns each distinct row with ``source_rows`` and ``loaded_rows``, how often the tables hold it,
    and whether they are equal.
    """
    source = spark.table(table)
    write_csv(source, folder)
    compared = count_rows_in_both(source, replace_table(read_csv(spark, folder, source.schema), copy)).checkpoint()
    return compared, compared.where("source_rows <> loaded_rows").isEmpty()


def count_rows_in_both(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each distinct row of two tables with the same columns, nulls equal, and its count in each."""
    tagged = source.withColumn("_loaded", F.lit(False)).unionByName(loaded.withColumn("_loaded", F.lit(True)))
    return tagged.groupBy(*source.columns).agg(
        F.count_if(~F.col("_loaded")).alias("source_rows"), F.count_if("_loaded").alias("loaded_rows")
    )


@dataclass
class ClassifierRun:
    examples: DataFrame
    vocabulary: DataFrame
    excluded_rows: int
    model: PipelineModel | None
    probabilities: DataFrame | None


def classifier_examples(rating_lines: DataFrame, classes: int = 20) -> tuple[DataFrame, DataFrame, int]:
    """Numbered, split and labelled examples, the label vocabulary and the count of excluded rows."""
    shared_folder(rating_lines.sparkSession)
    valid = valid_ratings(rating_lines, keep=("source_file", "line_no", "line"))
    split = ordered_split(valid, C.FILE_ORDER, 0.9, drop=("line",))
    # The vocabulary, all counts, each iteration of the fit and the metrics read these few columns again.
    split = split.select("position", "side", "user_id", "rating", "product_id").checkpoint()
    vocabulary = C.label_vocabulary(split, classes)
    examples = C.labelled_examples(split, vocabulary)
    total = split.count()
    excluded = total - examples.count()
    log.info("examples outside the %d classes: %d", classes, excluded)
    return examples, vocabulary, excluded


def classifier_train(
    rating_lines: DataFrame, classes: int = 20, seed: int = 42, model_path: str | None = None, max_iter: int = 100
) -> ClassifierRun:
    """Build examples, fit the network on the first 90% and score the holdout examples."""
    examples, vocabulary, excluded = classifier_examples(rating_lines, classes)
    train = examples.where(F.col("side") == "train")
    model = C.fit_classifier(train, classes, seed=seed, max_iter=max_iter)
    if model_path:
        C.SavedClassifier(model, vocabulary).save(model_path)
    holdout = examples.where(F.col("side") == "test")
    return ClassifierRun(examples, vocabulary, excluded, model, C.class_probabilities(model, holdout))


def classifier_train_evaluate(rating_lines: DataFrame, classes: int = 20, seed: int = 42) -> DataFrame:
    """One row: train and test rows kept, excluded rows, class count, holdout loss and accuracy."""
    run = classifier_train(rating_lines, classes, seed)
    counts = run.examples.groupBy().agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
    )
    metrics = C.classifier_metrics(run.probabilities).select("loss", "accuracy")
    spark = rating_lines.sparkSession
    c = counts.first()
    m = metrics.first()
    return spark.createDataFrame(
        [(c["train_rows"], c["test_rows"], run.excluded_rows, run.vocabulary.count(), m["loss"], m["accuracy"])],
        "train_rows bigint, test_rows bigint, excluded_rows bigint, classes int, loss double, accuracy double",
    )


def classify_with_saved_network(
    spark: SparkSession, rating_lines: DataFrame, records: DataFrame, model_path: str, classes: int = 20, seed: int = 42
) -> tuple[DataFrame, JobReport]:
    """Train the product classifier, save it, and classify typed ratings with what was saved."""
    report = JobReport()
    metrics = C.classifier_metrics(classifier_train(rating_lines, classes, seed, model_path).probabilities).first()
    report["test_rows"], report["loss"], report["accuracy"] = metrics["test_rows"], metrics["loss"], metrics["accuracy"]
    return C.SavedClassifier.load(spark, model_path).classify(records), report
