"""Mapping from each query that can be expressed in SQL to its equivalent SQL statement."""

from stallwise.cleaning import queries as cleaning
from stallwise.cleaning import sql as cleaning_sql
from stallwise.collection import queries as collection
from stallwise.collection import sql as collection_sql
from stallwise.evaluation import queries as evaluation
from stallwise.evaluation import sql as evaluation_sql
from stallwise.features import queries as features
from stallwise.features import sql as features_sql
from stallwise.integration import queries as integration
from stallwise.integration import sql as integration_sql
from stallwise.labeling import queries as labeling
from stallwise.labeling import sql as labeling_sql
from stallwise.preparation import queries as preparation
from stallwise.preparation import sql as preparation_sql
from stallwise.streaming import queries as streaming
from stallwise.streaming import sql as streaming_sql

SQL_PAIRS = {
    collection.write_category_files: collection_sql.CRAWLS,
    collection.merge_collected_crawls: collection_sql.ARCHIVED_RECORDS,
    cleaning.standardize_schema: cleaning_sql.STANDARD_RECORDS,
    cleaning.parse_listing_numbers: cleaning_sql.PARSED_NUMBERS,
    cleaning.parse_sold_counts: cleaning_sql.SOLD_COUNTS,
    cleaning.repair_listings: cleaning_sql.REPAIRED_RECORDS,
    cleaning.missing_value_audit: cleaning_sql.MISSING_VALUES,
    cleaning.dedup_best_record: cleaning_sql.DEDUPLICATED_RECORDS,
    integration.validate_listings: integration_sql.VALIDATION,
    integration.rejected_listings: integration_sql.REJECTED_LISTINGS,
    integration.integration_summary: integration_sql.INTEGRATION_SUMMARY,
    features.age_and_velocity: features_sql.AGES_AND_VELOCITIES,
    features.trend_scores: features_sql.TREND_SCORES,
    features.price_features: features_sql.PRICE_FEATURES,
    features.popularity_features: features_sql.POPULARITY_FEATURES,
    features.category_stats: features_sql.CATEGORY_STATS,
    features.category_context: features_sql.CATEGORY_CONTEXT,
    features.deal_scores: features_sql.DEAL_SCORES,
    features.scores_without_category: features_sql.MARKET_WIDE_SCORES,
    labeling.label_thresholds: labeling_sql.THRESHOLDS,
    preparation.training_rows: preparation_sql.TRAINING_ROWS,
    preparation.scaler_fit: preparation_sql.SCALER,
    preparation.feature_mapping: preparation_sql.FEATURE_MAPPING,
    preparation.feature_sets: preparation_sql.FEATURE_SETS,
    evaluation.decode_predictions: evaluation_sql.DECODED_PREDICTIONS,
    evaluation.enrich_predictions: evaluation_sql.ENRICHED_PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.accuracy_pivot: evaluation_sql.ACCURACY_BY_FEATURE_SET,
    evaluation.leakage_gap: evaluation_sql.LEAKAGE_GAP,
    streaming.stream_merge_files: streaming_sql.STREAM_MERGED_RECORDS,
    streaming.stream_collect_pages: streaming_sql.STREAM_COLLECTED_RECORDS,
    streaming.stream_best_record: streaming_sql.STREAM_BEST_RECORDS,
    streaming.stream_daily_raw_quality: streaming_sql.DAILY_QUALITY,
    streaming.stream_label_listings: streaming_sql.SCORES_AND_LABELS,
    streaming.stream_prediction_accuracy: streaming_sql.DAILY_ACCURACY,
}
