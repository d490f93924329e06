"""Named queries over a folder of input tables (``<folder>/<table>.parquet``).

Each function takes a session and the folder and returns a DataFrame; those
that publish something (tables, CSV folders, saved models, streams) write it
under a fresh folder or database in the cluster's shared folder and return
what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from recengine.operators import explanations as E
from recengine.operators import factors as FX
from recengine.operators import overlaps as O
from recengine.operators import quality as Q
from recengine.operators import recommendations as R
from recengine.operators import runs as RUNS
from recengine.operators import splits as S
from recengine.operators import tuning as T
from recengine.plans import jobs as J
from recengine.session import run_database, run_folder
from recengine.sinks import catalog as CAT
from recengine.sinks import files as FILES
from recengine.sources import rating_lines as RL
from recengine.sources import rating_records as RR
from recengine.sources.tables import ENRICHED_RESULT, read_table
from recengine.streaming import charts as CHARTS


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _ratings(spark, folder) -> DataFrame:
    return RL.valid_ratings(_t(spark, folder, "rating_lines"))


def _model(spark, folder) -> FX.FactorModel:
    return FX.FactorModel.from_tables(_t(spark, folder, "user_factors"), _t(spark, folder, "product_factors"))


def _enriched(spark, folder) -> DataFrame:
    lists = _t(spark, folder, "user_recommendations")
    return R.enriched_recommendations(lists, _t(spark, folder, "product_categories"))


# ---- the rating feed -----------------------------------------------------------------------


def parse_rating_lines(spark, folder):
    return RL.parse_rating_lines(_t(spark, folder, "rating_lines"))


def parse_rating_lines_strict(spark, folder):
    return RL.parse_rating_lines_strict(_t(spark, folder, "rating_lines"))


def split_rating_fields(spark, folder):
    return RL.split_rating_fields(_t(spark, folder, "rating_lines"))


def quarantine_rating_lines(spark, folder):
    """Invalid lines with their reason, written to a quarantine table next to the parsed ratings."""
    lines = _t(spark, folder, "rating_lines")
    root = run_folder(spark, "ratings")
    RL.parse_rating_lines(lines).write.mode("overwrite").parquet(f"{root}/ratings")
    RL.quarantine_rating_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def count_ratings(spark, folder):
    return Q.count_ratings(_t(spark, folder, "rating_lines"))


def rating_matrix_size(spark, folder):
    return Q.rating_matrix_size(_ratings(spark, folder))


def approx_matrix_size(spark, folder):
    return Q.approx_matrix_size(_ratings(spark, folder))


def rating_file_quality_report(spark, folder):
    return Q.rating_file_quality_report(_t(spark, folder, "rating_lines"))


def random_split(spark, folder):
    return S.random_split(_ratings(spark, folder))


def ordered_split(spark, folder):
    valid = RL.valid_ratings(_t(spark, folder, "rating_lines"), keep=("source_file", "line_no", "line"))
    split = S.ordered_split(valid, ["source_file", "line_no", "line"], 0.9, drop=("line",))
    return split.select("position", "source_file", "line_no", "user_id", "product_id", "rating", "side")


def unified_ratings(spark, folder):
    return R.unified_ratings(_ratings(spark, folder), RR.clean_ratings(_t(spark, folder, "rating_records")))


def category_rating_summary(spark, folder):
    return R.category_rating_summary(_ratings(spark, folder), _t(spark, folder, "product_categories"))


def also_rated_products(spark, folder):
    """The ten products whose raters overlap most with each product's own, published as a table of their own."""
    return CAT.replace_table(O.also_rated(_ratings(spark, folder)), f"{run_database(spark, 'catalog')}.also_rated")


# ---- the typed export ----------------------------------------------------------------------


def ingest_rating_records(spark, folder):
    """Every record with its status; 'ok' rows go to a ratings table, rejected ones to quarantine."""
    checked = RR.ingest_rating_records(_t(spark, folder, "rating_records"))
    root = run_folder(spark, "records")
    checked.write.mode("overwrite").partitionBy("status").parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    stored.where("status = 'ok'").drop("status", "reason").write.parquet(f"{root}/ratings")
    stored.where("status = 'rejected'").drop("status").write.parquet(f"{root}/quarantine")
    return stored.select("user_id", "product_id", "rating", "rated_at", "status", "reason")


def preview_ratings(spark, folder):
    return RR.preview_ratings(_t(spark, folder, "rating_records"))


# ---- categories ----------------------------------------------------------------------------


def load_category_file(spark, folder):
    db = run_database(spark, "catalog")
    return J.load_category_file(spark, _t(spark, folder, "category_lines"), f"{db}.category_type")


def overwrite_table_by_name(spark, folder):
    categories = _t(spark, folder, "product_categories")
    db = run_database(spark, "catalog")
    name = f"{db}.category_type"
    CAT.replace_table(categories, name)
    reordered = categories.where(F.col("category").isNotNull()).select("channel", "category", "product_id")
    return CAT.insert_overwrite_by_name(reordered, name)


def export_table_sample(spark, folder):
    db = run_database(spark, "catalog")
    table = CAT.replace_table(_t(spark, folder, "product_categories"), f"{db}.product_categories")
    return J.export_table_sample(spark, table, run_folder(spark, "sample"), 50)


def export_table_csv_roundtrip(spark, folder):
    """Export the whole category table as CSV, load the files into a second table, and compare both."""
    db = run_database(spark, "catalog")
    CAT.replace_table(_t(spark, folder, "product_categories"), f"{db}.product_categories")
    return J.export_table_roundtrip(spark, f"{db}.product_categories", run_folder(spark, "csv"), f"{db}.loaded")[0]


# ---- stored recommendation lists -----------------------------------------------------------


def flatten_recommendations(spark, folder):
    return R.flatten_recommendations(_t(spark, folder, "user_recommendations"))


def enrich_with_category(spark, folder):
    return _enriched(spark, folder)


def distinct_categories(spark, folder):
    return R.distinct_categories(_t(spark, folder, "user_recommendations"), _t(spark, folder, "product_categories"))


def uncategorized_recommended_products(spark, folder):
    return R.uncategorized_recommended_products(
        _t(spark, folder, "user_recommendations"), _t(spark, folder, "product_categories")
    )


def recommendations_in_category(spark, folder):
    return R.recommendations_in_category(_enriched(spark, folder), "home/kitchen")


def category_export_counts(spark, folder):
    return R.category_export_counts(_enriched(spark, folder))


def export_recommendations_by_category(spark, folder):
    path = run_folder(spark, "category-export")
    FILES.write_by_category(_enriched(spark, folder), path)
    return FILES.read_by_category(spark, path, ENRICHED_RESULT)


def refresh_category_export(spark, folder):
    """Export every category, then re-export 'books' alone; other folders stay as written."""
    enriched = _enriched(spark, folder)
    path = run_folder(spark, "category-export")
    FILES.write_by_category(enriched, path)
    FILES.replace_category(enriched, path, "books")
    return FILES.read_by_category(spark, path, ENRICHED_RESULT, value="books")


def read_category_export(spark, folder):
    path = run_folder(spark, "category-export")
    FILES.write_by_category(_enriched(spark, folder), path)
    return FILES.read_by_category(spark, path, ENRICHED_RESULT, value="07")


def create_empty_result_table(spark, folder):
    db = run_database(spark, "catalog")
    return CAT.create_empty_table(_enriched(spark, folder), f"{db}.channel_result")


def load_result_files(spark, folder):
    db = run_database(spark, "catalog")
    table, _ = J.load_result_files(spark, _t(spark, folder, "export_lines"), f"{db}.recommend_result")
    return table


def export_recommendation_changes(spark, folder):
    """Export what changed between the two latest published runs, and read it back."""
    path = run_folder(spark, "changes")
    changes = RUNS.run_changes(RUNS.exported_runs(_t(spark, folder, "export_lines")))
    FILES.write_csv(changes, path)
    return FILES.read_csv(spark, path, changes.schema)


def measure_published_recommendations(spark, folder):
    """Per published run and category, how many recommended products users then rated, and how well."""
    return RUNS.measure_runs(RUNS.exported_runs(_t(spark, folder, "export_lines")), _t(spark, folder, "rating_records"))


# ---- factor models -------------------------------------------------------------------------


def recommend_top10_with_category(spark, folder):
    """Top 10 per user from the saved model with category and channel; replaces table channel_result."""
    model = _model(spark, folder)
    result = J.recommend_with_categories(model, _t(spark, folder, "product_categories"), 10)
    db = run_database(spark, "catalog")
    return CAT.replace_table(result, f"{db}.channel_result")


def explain_recommendations(spark, folder):
    """The three rated products that add most to the score of each stored recommendation."""
    ratings = RR.clean_ratings(_t(spark, folder, "rating_records")).where(F.abs("rating") < float("inf"))
    recommended = R.flatten_recommendations(_t(spark, folder, "user_recommendations"))
    return E.explain_recommendations(recommended, ratings, _model(spark, folder).product_factors, k=3)


def validate_factor_model(spark, folder):
    return FX.validate_factor_model(_model(spark, folder), rank=10)


def save_factor_model(spark, folder):
    path = run_folder(spark, "factor-model")
    _model(spark, folder).save(path)
    return FX.FactorModel.load(spark, path).sides()


def solve_user_factors(spark, folder):
    ratings = RR.clean_ratings(_t(spark, folder, "rating_records"))
    return FX.solve_user_factors(ratings, _model(spark, folder).product_factors, reg=0.01)


def als_sweeps_from_given_factors(spark, folder):
    ratings = RR.clean_ratings(_t(spark, folder, "rating_records"))
    users, products = FX.als_sweeps(ratings, _model(spark, folder), sweeps=2, reg=0.01)
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        products.select(F.lit("product").alias("side"), "id", "features")
    )


def recommend_from_saved_model(spark, folder):
    """Save the given factors as a model folder, then run the saved-model job on it."""
    model_path = run_folder(spark, "factor-model")
    _model(spark, folder).save(model_path)
    out = run_folder(spark, "recommendations")
    J.recommend_from_saved_model(spark, model_path, _t(spark, folder, "category_lines"), out, k=1)
    return FILES.read_csv(
        spark,
        out,
        "user_id bigint, product_id bigint, score double, rec_rank int, category string, channel string",
    )


# ---- fitting -------------------------------------------------------------------------------


def tune_and_publish_recommendations(spark, folder):
    """Strict main job with tuning: the best of eight models recommends one product per user."""
    root = run_folder(spark, "tuned")
    result, _ = J.tune_and_publish(
        spark,
        _t(spark, folder, "clean_rating_lines"),
        _t(spark, folder, "category_lines"),
        f"{root}/categories",
        f"{run_database(spark, 'catalog')}.channel_result",
        f"{root}/model",
        f"{root}/trials",
    )
    return result


def train_save_model(spark, folder):
    path = run_folder(spark, "factor-model")
    model = J.train_save_model(spark, _t(spark, folder, "rating_lines"), path)
    return model.sides().select("side", F.col("id").cast("int").alias("id"), "features")


def train_recommend_publish(spark, folder):
    db = run_database(spark, "catalog")
    result, _ = J.train_recommend_publish(
        spark,
        _t(spark, folder, "rating_lines"),
        _t(spark, folder, "category_lines"),
        run_folder(spark, "category-export"),
        f"{db}.channel_result",
    )
    return result


def recommend_users_for_products(spark, folder):
    """The main job the other way round: the best user of each product, published as a table of its own."""
    lines, categories = (_t(spark, folder, name) for name in ("rating_lines", "category_lines"))
    table = f"{run_database(spark, 'catalog')}.users_for_products"
    out = run_folder(spark, "category-export")
    return J.train_recommend_publish(spark, lines, categories, out, table, users_for_products=True)[0]


def best_trial(spark, folder):
    return T.best_trial(_t(spark, folder, "tuning_trials"))


# ---- the product classifier ----------------------------------------------------------------


def classifier_examples(spark, folder):
    examples, _, _ = J.classifier_examples(_t(spark, folder, "rating_lines"))
    return examples


def classifier_label_vocabulary(spark, folder):
    _, vocabulary, _ = J.classifier_examples(_t(spark, folder, "rating_lines"))
    return vocabulary


def classifier_fit(spark, folder):
    run = J.classifier_train(_t(spark, folder, "rating_lines"), model_path=run_folder(spark, "classifier"))
    return run.probabilities


def classifier_train_evaluate(spark, folder):
    return J.classifier_train_evaluate(_t(spark, folder, "rating_lines"))


def classify_with_saved_network(spark, folder):
    """Train and save the product classifier, then classify the typed export with the saved files."""
    lines, records = _t(spark, folder, "rating_lines"), _t(spark, folder, "rating_records")
    return J.classify_with_saved_network(spark, lines, records, run_folder(spark, "classifier"))[0]


# ---- streams -------------------------------------------------------------------------------


def _landing(folder):
    """The rating lines as a pattern, which the stream source takes for one file and for a folder of files."""
    return f"{folder}/rating_lines.parque[t]"


def stream_weekly_product_charts(spark, folder):
    """Weekly charts of the ten most rated products from the landed lines; a second run changes nothing."""
    root = run_folder(spark, "charts")
    for _ in range(2):
        CHARTS.refresh_charts(spark, _landing(folder), f"{root}/raters", f"{root}/checkpoint")
    return CHARTS.read_charts(spark, f"{root}/raters")


# ---- building blocks on their own ----------------------------------------------------------


def scan_table(spark, folder):
    """Load the category table into the catalog and scan all its columns back."""
    db = run_database(spark, "catalog")
    CAT.replace_table(_t(spark, folder, "product_categories"), f"{db}.product_categories")
    return CAT.scan_table(spark, f"{db}.product_categories")


def write_csv(spark, folder):
    """Write the enriched recommendations as one headerless CSV folder and read it back."""
    path = run_folder(spark, "csv")
    FILES.write_csv(_enriched(spark, folder), path)
    return FILES.read_csv(spark, path, ENRICHED_RESULT)


def replace_table(spark, folder):
    """Replace catalog table channel_result with the enriched recommendations."""
    db = run_database(spark, "catalog")
    return CAT.replace_table(_enriched(spark, folder), f"{db}.channel_result")


def sql_over_view(spark, folder):
    """SQL over the enriched recommendations registered as a view, the category bound as a parameter."""
    view = f"recommendations_{run_folder(spark, 'v').rsplit('-', 1)[-1]}"
    return CAT.sql_over_view(
        spark,
        _enriched(spark, folder),
        view,
        [f"SELECT * FROM {view} WHERE category = :category"],
        args={"category": "home/kitchen"},
    )


def project_pairs(spark, folder):
    """The (user, product) pairs of the valid feed, repeats kept, as scored by a model."""
    return _ratings(spark, folder).select("user_id", "product_id")
