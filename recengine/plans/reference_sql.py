"""Reference SQL (DuckDB dialect) stating what each named query returns.

Every statement reads the input tables as views named after them. Queries
whose results are learned (model fits, the classifier), approximate, or an
unspecified sample have no entry: their tests check laws and invariants.
"""

from __future__ import annotations

from recengine.operators.overlaps import also_rated_sql
from recengine.operators.predictions import (
    EVALUATE_TOP10_LISTS_SQL,
    EVALUATE_SAVED_MODEL_SQL,
    JOIN_PREDICTIONS_SQL,
    REGRESSION_METRICS_SQL,
    SCORE_PAIRS_SQL,
)
from recengine.operators.quality import COUNT_RATINGS_SQL, RATING_FILE_QUALITY_REPORT_SQL, RATING_MATRIX_SIZE_SQL
from recengine.operators.recommendations import (
    CATEGORY_EXPORT_COUNTS_SQL,
    DISTINCT_CATEGORIES_SQL,
    ENRICHED_RECOMMENDATIONS_SQL,
    FLATTEN_RECOMMENDATIONS_SQL,
    HOME_KITCHEN_RECOMMENDATIONS_SQL,
    UNCATEGORIZED_RECOMMENDED_PRODUCTS_SQL,
    category_rating_summary_sql,
    unified_ratings_sql,
)
from recengine.operators.runs import MEASURE_RUNS_SQL, RUN_CHANGES_SQL
from recengine.operators.topk import (
    SIMILAR_PRODUCTS_SQL,
    TOP_PRODUCTS_PER_USER_SQL,
    TOP_UNRATED_PRODUCTS_SQL,
    TOP_USERS_PER_PRODUCT_SQL,
    _top_sql,
)
from recengine.operators.tuning import BEST_TRIAL_SQL
from recengine.operators.upsert import UPSERT_LATEST_RATINGS_SQL
from recengine.sources.categories import (
    DUPLICATE_CATEGORY_PRODUCTS_SQL,
    MERGE_CATEGORY_UPDATES_SQL,
    PARSED_CATEGORY_LINES_SQL,
    SCAN_CATEGORIES_SQL,
)
from recengine.sources.exports import LOAD_RESULT_FILES_SQL
from recengine.sources.rating_lines import (
    PARSE_RATING_LINES_SQL,
    QUARANTINE_RATING_LINES_SQL,
    SPLIT_RATING_FIELDS_SQL,
    VALID_RATING_LINES_SQL,
)
from recengine.sources.rating_records import CLEAN_RATINGS_SQL, INGEST_RATING_RECORDS_SQL, PREVIEW_RATINGS_SQL
from recengine.streaming.charts import WEEKLY_CHARTS_SQL

# The split bucket of a pair, as DuckDB computes it.
BUCKET_SQL = "CAST(('0x' || substr(md5(concat_ws(':', 42, user_id, product_id)), 1, 8))::BIGINT % 10000 AS INTEGER)"

RANDOM_SPLIT_SQL = f"""
SELECT user_id, product_id, rating, bucket, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS side
FROM (SELECT user_id, product_id, rating, {BUCKET_SQL} AS bucket FROM ({VALID_RATING_LINES_SQL}))
"""

_SIDED = f"""(SELECT *, {BUCKET_SQL} < 8000 AS in_train FROM ({VALID_RATING_LINES_SQL}))"""

COLD_START_HOLDOUT_PAIRS_SQL = f"""
SELECT user_id, product_id, rating,
       CASE WHEN NOT u_seen AND NOT p_seen THEN 'both' WHEN NOT u_seen THEN 'user' ELSE 'product' END AS unseen
FROM (
  SELECT h.user_id, h.product_id, h.rating,
         h.user_id IN (SELECT user_id FROM {_SIDED} WHERE in_train) AS u_seen,
         h.product_id IN (SELECT product_id FROM {_SIDED} WHERE in_train) AS p_seen
  FROM {_SIDED} h WHERE NOT h.in_train
) WHERE NOT u_seen OR NOT p_seen
"""

_NUMBERED = f"""(SELECT *, row_number() OVER (ORDER BY source_file, line_no, line) AS position,
                       count(*) OVER () AS n FROM ({VALID_RATING_LINES_SQL}))"""

ORDERED_SPLIT_SQL = f"""
SELECT position, source_file, line_no, user_id, product_id, rating,
       CASE WHEN position <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS side
FROM {_NUMBERED}
"""

CLASSIFIER_LABEL_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY training_rows DESC, product_id) - 1 AS INTEGER) AS label,
       product_id, training_rows
FROM (SELECT product_id, count(*) AS training_rows FROM ({ORDERED_SPLIT_SQL}) WHERE side = 'train'
      GROUP BY product_id)
ORDER BY training_rows DESC, product_id LIMIT 20
"""

CLASSIFIER_EXAMPLES_SQL = f"""
SELECT s.position, s.side, s.user_id, s.rating, s.product_id, v.label
FROM ({ORDERED_SPLIT_SQL}) s JOIN ({CLASSIFIER_LABEL_VOCABULARY_SQL}) v ON s.product_id = v.product_id
"""

EXPORTED_RECOMMENDATIONS_SQL = f"""
SELECT * FROM ({ENRICHED_RECOMMENDATIONS_SQL}) WHERE category IS NOT NULL AND category <> ''
"""

BOOKS_RECOMMENDATIONS_SQL = f"SELECT * FROM ({ENRICHED_RECOMMENDATIONS_SQL}) WHERE category = 'books'"

CATEGORY_07_RECOMMENDATIONS_SQL = f"SELECT * FROM ({ENRICHED_RECOMMENDATIONS_SQL}) WHERE category = '07'"

EMPTY_RESULT_TABLE_SQL = f"SELECT * FROM ({ENRICHED_RECOMMENDATIONS_SQL}) WHERE false"

CATEGORIZED_PRODUCTS_SQL = "SELECT product_id, category, channel FROM product_categories WHERE category IS NOT NULL"

TOP10_WITH_CATEGORY_SQL = f"""
SELECT t.user_id, t.product_id, t.score, t.rec_rank, c.category, c.channel
FROM ({TOP_PRODUCTS_PER_USER_SQL}) t LEFT JOIN product_categories c ON t.product_id = c.product_id
"""

TOP1_WITH_CATEGORY_LINES_SQL = f"""
SELECT t.user_id, t.product_id, t.score, t.rec_rank, c.category, c.channel
FROM ({_top_sql("user_factors", "product_factors", "user_id", "product_id", 1)}) t
LEFT JOIN ({PARSED_CATEGORY_LINES_SQL}) c ON t.product_id = c.product_id
"""

FACTOR_SIDES_SQL = """
SELECT 'user' AS side, id, features FROM user_factors
UNION ALL SELECT 'product' AS side, id, features FROM product_factors
"""

_VALIDATE_SIDE = """
SELECT '{side}' AS side, count(*) AS vectors, count(DISTINCT id) AS distinct_ids,
       CAST(min(len(features)) AS INTEGER) AS min_length, CAST(max(len(features)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE features IS NULL) AS null_vectors,
       count(*) FILTER (WHERE features IS NOT NULL AND
             len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0) AS bad_vectors,
       count(*) FILTER (WHERE features IS NOT NULL AND len(features) > 0 AND
             len(list_filter(features, lambda x: x IS NULL OR x <> 0)) = 0) AS zero_vectors
FROM {table}
"""

VALIDATE_FACTOR_MODEL_SQL = f"""
SELECT *, distinct_ids = vectors AND coalesce(min_length = 10 AND max_length = 10, false)
          AND null_vectors = 0 AND bad_vectors = 0 AS valid
FROM ({_VALIDATE_SIDE.format(side="user", table="user_factors")}
      UNION ALL {_VALIDATE_SIDE.format(side="product", table="product_factors")})
"""

INGESTED_RATING_LINES_SQL = f"""
SELECT source_file, line_no, landed_at, user_id, product_id, rating, event_time
FROM ({VALID_RATING_LINES_SQL.replace("FROM rating_lines", "FROM (SELECT DISTINCT * FROM rating_lines)")})
"""

STREAM_LATEST_RATINGS_SQL = f"""
SELECT user_id, product_id, rating, event_time, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
          ORDER BY event_time DESC NULLS LAST, landed_at DESC, source_file DESC, line_no DESC) AS rn
  FROM ({VALID_RATING_LINES_SQL})
) WHERE rn = 1
"""

# A lossless export loads every row as often as the table holds it.
CSV_ROUNDTRIP_SQL = """
SELECT product_id, category, channel, count(*) AS source_rows, count(*) AS loaded_rows
FROM product_categories GROUP BY ALL
"""

REFERENCE_SQL = {
    "scan_categories": SCAN_CATEGORIES_SQL,
    "export_recommendations_by_category": EXPORTED_RECOMMENDATIONS_SQL,
    "refresh_category_export": BOOKS_RECOMMENDATIONS_SQL,
    "create_empty_result_table": EMPTY_RESULT_TABLE_SQL,
    "overwrite_table_by_name": CATEGORIZED_PRODUCTS_SQL,
    "read_category_export": CATEGORY_07_RECOMMENDATIONS_SQL,
    "category_export_counts": CATEGORY_EXPORT_COUNTS_SQL,
    "recommendations_in_category": HOME_KITCHEN_RECOMMENDATIONS_SQL,
    "duplicate_category_products": DUPLICATE_CATEGORY_PRODUCTS_SQL,
    "distinct_categories": DISTINCT_CATEGORIES_SQL,
    "uncategorized_recommended_products": UNCATEGORIZED_RECOMMENDED_PRODUCTS_SQL,
    "classifier_examples": CLASSIFIER_EXAMPLES_SQL,
    "classifier_label_vocabulary": CLASSIFIER_LABEL_VOCABULARY_SQL,
    "recommend_top10_with_category": TOP10_WITH_CATEGORY_SQL,
    "recommend_unrated_products": TOP_UNRATED_PRODUCTS_SQL,
    "evaluate_top10_lists": EVALUATE_TOP10_LISTS_SQL,
    "also_rated_products": also_rated_sql(VALID_RATING_LINES_SQL),
    "export_table_csv_roundtrip": CSV_ROUNDTRIP_SQL,
    "export_recommendation_changes": RUN_CHANGES_SQL,
    "measure_published_recommendations": MEASURE_RUNS_SQL,
    "stream_weekly_product_charts": WEEKLY_CHARTS_SQL,
    "category_rating_summary": category_rating_summary_sql(VALID_RATING_LINES_SQL),
    "cold_start_holdout_pairs": COLD_START_HOLDOUT_PAIRS_SQL,
    "ingest_rating_lines_stream": INGESTED_RATING_LINES_SQL,
    "quarantine_rating_lines": QUARANTINE_RATING_LINES_SQL,
    "ingest_rating_records": INGEST_RATING_RECORDS_SQL,
    "upsert_latest_ratings": UPSERT_LATEST_RATINGS_SQL,
    "stream_upsert_latest_ratings": STREAM_LATEST_RATINGS_SQL,
    "merge_category_updates": MERGE_CATEGORY_UPDATES_SQL,
    "unified_ratings": unified_ratings_sql(VALID_RATING_LINES_SQL, CLEAN_RATINGS_SQL),
    "rating_file_quality_report": RATING_FILE_QUALITY_REPORT_SQL,
    "parse_rating_lines": PARSE_RATING_LINES_SQL,
    "split_rating_fields": SPLIT_RATING_FIELDS_SQL,
    "recommend_from_saved_model": TOP1_WITH_CATEGORY_LINES_SQL,
    "load_result_files": LOAD_RESULT_FILES_SQL,
    "load_category_file": SCAN_CATEGORIES_SQL,
    "evaluate_saved_model": EVALUATE_SAVED_MODEL_SQL,
    "best_trial": BEST_TRIAL_SQL,
    "random_split": RANDOM_SPLIT_SQL,
    "ordered_split": ORDERED_SPLIT_SQL,
    "save_factor_model": FACTOR_SIDES_SQL,
    "validate_factor_model": VALIDATE_FACTOR_MODEL_SQL,
    "flatten_recommendations": FLATTEN_RECOMMENDATIONS_SQL,
    "enrich_with_category": ENRICHED_RECOMMENDATIONS_SQL,
    "join_predictions": JOIN_PREDICTIONS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "top_products_per_user": TOP_PRODUCTS_PER_USER_SQL,
    "top_users_per_product": TOP_USERS_PER_PRODUCT_SQL,
    "similar_products": SIMILAR_PRODUCTS_SQL,
    "score_pairs": SCORE_PAIRS_SQL,
    "preview_ratings": PREVIEW_RATINGS_SQL,
    "count_ratings": COUNT_RATINGS_SQL,
    "rating_matrix_size": RATING_MATRIX_SIZE_SQL,
}

