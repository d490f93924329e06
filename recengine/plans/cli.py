"""Command line for the batch jobs, for ``spark-submit``.

Example::

    spark-submit --py-files recengine.zip -m recengine.plans.cli train-recommend-publish \\
        --ratings hdfs:///landing/ratings --categories hdfs:///landing/catalog \\
        --output hdfs:///exports/recommendations --table recs.channel_result
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from recengine.operators.als import AlsSettings
from recengine.operators.factors import FactorModel
from recengine.plans import jobs
from recengine.sources.exports import read_export_lines
from recengine.sources.tables import RATING_LINES
from recengine.sources.text import read_landed_text
from recengine.streaming.refresh import read_counts, refresh_recommendations


def _lines(spark: SparkSession, path: str, fmt: str):
    if fmt == "parquet":
        return spark.read.schema(RATING_LINES).parquet(path)
    return read_landed_text(spark, path)


def train_recommend_publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    settings = AlsSettings(rank=args.rank, max_iter=args.iterations, reg_param=args.reg, blocks=args.blocks)
    _, report = jobs.train_recommend_publish(
        spark,
        _lines(spark, args.ratings, args.format),
        _lines(spark, args.categories, args.format),
        args.output,
        args.table,
        strict=args.strict,
        settings=settings,
        k=args.top,
        model_path=args.model,
        users_for_products=args.users_for_products,
    )
    return report.values


def recommend_saved(spark: SparkSession, args: argparse.Namespace) -> dict:
    categories = _lines(spark, args.categories, args.format)
    jobs.recommend_from_saved_model(spark, args.model, categories, args.output, k=args.top)
    return {"output": args.output}


def tune_and_publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    ratings, categories = (_lines(spark, path, args.format) for path in (args.ratings, args.categories))
    _, report = jobs.tune_and_publish(
        spark, ratings, categories, args.output, args.table, args.model, args.trials, k=args.top
    )
    return report.values


def refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    products = FactorModel.load(spark, args.model).product_factors
    refresh_recommendations(spark, args.ratings, products, args.lists, args.checkpoint, k=args.top)
    return read_counts(spark, args.lists).first().asDict()


def classify(spark: SparkSession, args: argparse.Namespace) -> dict:
    lines, records = _lines(spark, args.ratings, args.format), spark.read.parquet(args.records)
    classified, report = jobs.classify_with_saved_network(spark, lines, records, args.model, args.classes, args.seed)
    classified.write.mode("overwrite").parquet(args.output)
    return report.values


def load_catalog(spark: SparkSession, args: argparse.Namespace) -> dict:
    tables = [f"{args.database}.{name}" for name in (args.category_table, args.result_table)]
    files = jobs.load_catalog_tables(spark, args.categories, args.results, *tables, args.sample)
    totals = files.agg(F.count("*").alias("files"), F.sum("loaded_rows").alias("loaded_rows"), F.sum("rejected_rows").alias("rejected_rows"))
    files.write.mode("overwrite").json(args.report)
    return totals.first().asDict()


def check_export(spark: SparkSession, args: argparse.Namespace) -> dict:
    compared, equal = jobs.export_table_roundtrip(spark, args.table, args.output, args.copy)
    return {"equal": equal, "distinct_rows": compared.count()}


def load_results(spark: SparkSession, args: argparse.Namespace) -> dict:
    table, rejected = jobs.load_result_files(spark, read_export_lines(spark, args.folder), args.table)
    return {"loaded_rows": table.count(), "rejected_rows": rejected}


def load_categories(spark: SparkSession, args: argparse.Namespace) -> dict:
    table = jobs.load_category_file(spark, _lines(spark, args.categories, args.format), args.table)
    return {"loaded_rows": table.count()}


def export_table(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {"exported_rows": jobs.export_table_sample(spark, spark.table(args.table), args.output, args.rows).count()}


def classifier(spark: SparkSession, args: argparse.Namespace) -> dict:
    lines = _lines(spark, args.ratings, args.format)
    return jobs.classifier_train_evaluate(lines, args.classes, args.seed).first().asDict()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recengine")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, run, text: str, fmt: str | None = "text") -> argparse.ArgumentParser:
        added = sub.add_parser(name, help=text)
        added.set_defaults(run=run)
        if fmt:
            added.add_argument("--format", choices=("text", "parquet"), default=fmt)
        return added

    trp = job("train-recommend-publish", train_recommend_publish, "fit, evaluate, recommend and publish")
    trp.add_argument("--ratings", required=True)
    trp.add_argument("--categories", required=True)
    trp.add_argument("--output", required=True, help="folder for the per-category CSV folders")
    trp.add_argument("--table", required=True, help="catalog table to replace, e.g. db.channel_result")
    trp.add_argument("--strict", action="store_true", help="fail on the first invalid rating line")
    trp.add_argument("--rank", type=int, default=10)
    trp.add_argument("--iterations", type=int, default=4)
    trp.add_argument("--reg", type=float, default=0.0001)
    trp.add_argument("--blocks", type=int, help="ALS blocks; by default they follow the number of ratings")
    trp.add_argument("--top", type=int, default=1)
    trp.add_argument("--model", help="also save the factor model here")
    trp.add_argument("--users-for-products", action="store_true", help="publish the best users of each product instead")

    tuned = job("tune-and-publish", tune_and_publish, "fit a parameter grid on a clean feed, publish the best model's results")
    tuned.add_argument("--ratings", required=True, help="an invalid line fails the job")
    tuned.add_argument("--categories", required=True)
    tuned.add_argument("--output", required=True, help="folder for the per-category CSV folders")
    tuned.add_argument("--table", required=True)
    tuned.add_argument("--model", required=True, help="where the best model is saved")
    tuned.add_argument("--trials", required=True, help="folder that all trials are logged to")
    tuned.add_argument("--top", type=int, default=1)

    fresh = job("refresh", refresh, "bring stored top-k lists up to date with landed rating files", fmt=None)
    fresh.add_argument("--ratings", required=True, help="landing folder of Parquet line tables")
    fresh.add_argument("--model", required=True)
    fresh.add_argument("--lists", required=True, help="folder that keeps the lists and their sums")
    fresh.add_argument("--checkpoint", required=True)
    fresh.add_argument("--top", type=int, default=10)

    catalog = job("load-catalog", load_catalog, "load category and result files into tables, with an account per file", fmt=None)
    catalog.add_argument("--categories", required=True, help="folder, searched with all folders in it")
    catalog.add_argument("--results", required=True, help="folder, searched with all folders in it")
    catalog.add_argument("--database", required=True)
    catalog.add_argument("--category-table", default="category_type")
    catalog.add_argument("--result-table", default="recommend_result")
    catalog.add_argument("--sample", required=True, help="folder for up to 50 category rows as one CSV file")
    catalog.add_argument("--report", required=True, help="folder for the loaded and rejected rows of each file")

    lossless = job("check-export", check_export, "export a table as CSV, load it into another one and compare both", fmt=None)
    lossless.add_argument("--table", required=True)
    lossless.add_argument("--output", required=True)
    lossless.add_argument("--copy", required=True, help="table that the files are loaded into")

    rec = job("recommend-saved", recommend_saved, "recommend from a saved factor model")
    rec.add_argument("--model", required=True)
    rec.add_argument("--categories", required=True)
    rec.add_argument("--output", required=True)
    rec.add_argument("--top", type=int, default=1)

    results = job("load-results", load_results, "replace a table with the rows of exported .csv files", fmt=None)
    results.add_argument("--folder", required=True, help="searched with all folders in it")
    results.add_argument("--table", required=True)

    categories = job("load-categories", load_categories, "replace a table with the rows of category files")
    categories.add_argument("--categories", required=True)
    categories.add_argument("--table", required=True)

    export = job("export-table", export_table, "write some rows of a table as one CSV file", fmt=None)
    export.add_argument("--table", required=True)
    export.add_argument("--output", required=True)
    export.add_argument("--rows", type=int, default=50)

    # Text files carry no line numbers, which the split into first and last lines needs.
    network = job("classifier", classifier, "train and evaluate the product classifier", fmt="parquet")
    network.add_argument("--ratings", required=True)
    network.add_argument("--classes", type=int, default=20)
    network.add_argument("--seed", type=int, default=42)

    saved = job("classify", classify, "train and save the product classifier, and classify typed ratings with it", fmt="parquet")
    saved.add_argument("--ratings", required=True)
    saved.add_argument("--records", required=True, help="Parquet table with user_id and rating")
    saved.add_argument("--model", required=True)
    saved.add_argument("--output", required=True)
    saved.add_argument("--classes", type=int, default=20)
    saved.add_argument("--seed", type=int, default=42)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"recengine-{args.job}").getOrCreate()
    print(json.dumps(args.run(spark, args), default=str))


if __name__ == "__main__":
    main()
