"""Each report job returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from chanlake.plans import jobs
from chanlake.plans import reference_sql as R
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

CASES = {
    "dedup_messages": (jobs.dedup_messages, R.DEDUP_MESSAGES_SQL),
    "dedup_messages_keep_last": (jobs.dedup_messages_keep_last, R.DEDUP_MESSAGES_KEEP_LAST_SQL),
    "parse_message_dates": (jobs.parse_message_dates, R.PARSE_MESSAGE_DATES_SQL),
    "stg_messages": (jobs.stg_messages, R.STG_MESSAGES_SQL),
    "dim_channels": (jobs.dim_channels, R.DIM_CHANNELS_SQL),
    "dim_dates": (jobs.dim_dates, R.DIM_DATES_SQL),
    "fct_messages": (jobs.fct_messages, R.FCT_MESSAGES_SQL),
    "star_join": (jobs.star_join, R.STAR_JOIN_SQL),
    "channel_activity": (jobs.channel_activity, R.CHANNEL_ACTIVITY_SQL),
    "channel_activity_all": (jobs.channel_activity_all, R.CHANNEL_ACTIVITY_ALL_SQL),
    "batch_activity_requests": (jobs.batch_activity_requests, R.BATCH_ACTIVITY_REQUESTS_SQL),
    "build_raw_detections": (jobs.build_raw_detections, R.BUILD_RAW_DETECTIONS_SQL),
    "fct_image_detections": (jobs.fct_image_detections, R.FCT_IMAGE_DETECTIONS_SQL),
    "fct_image_detections_by_channel": (jobs.fct_image_detections_by_channel, R.FCT_IMAGE_DETECTIONS_BY_CHANNEL_SQL),
    "visual_content_stats": (jobs.visual_content_stats, R.VISUAL_CONTENT_STATS_SQL),
    "parse_image_paths": (jobs.parse_image_paths, R.PARSE_IMAGE_PATHS_SQL),
    "summarize_detections": (jobs.summarize_detections, R.SUMMARIZE_DETECTIONS_SQL),
    "classify_images": (jobs.classify_images, R.CLASSIFY_IMAGES_SQL),
    "latest_detection_per_image": (jobs.latest_detection_per_image, R.LATEST_DETECTION_PER_IMAGE_SQL),
    "category_changes_between_runs": (jobs.category_changes_between_runs, R.CATEGORY_CHANGES_BETWEEN_RUNS_SQL),
    "detection_class_counts": (jobs.detection_class_counts, R.DETECTION_CLASS_COUNTS_SQL),
    "detection_categories_by_model": (jobs.detection_categories_by_model, R.DETECTION_CATEGORIES_BY_MODEL_SQL),
    "visual_content_by_channel": (jobs.visual_content_by_channel, R.VISUAL_CONTENT_BY_CHANNEL_SQL),
    "channel_daily_engagement": (jobs.channel_daily_engagement, R.CHANNEL_DAILY_ENGAGEMENT_SQL),
    "weekday_activity": (jobs.weekday_activity, R.WEEKDAY_ACTIVITY_SQL),
    "monthly_channel_summary": (jobs.monthly_channel_summary, R.MONTHLY_CHANNEL_SUMMARY_SQL),
    "search_messages": (jobs.search_messages, R.SEARCH_MESSAGES_SQL),
    "batch_search_requests": (jobs.batch_search_requests, R.BATCH_SEARCH_REQUESTS_SQL),
    "search_hit_rate": (jobs.search_hit_rate, R.SEARCH_HIT_RATE_SQL),
    "trending_tokens": (jobs.trending_tokens, R.TRENDING_TOKENS_SQL),
    "engagement_by_image_category": (jobs.engagement_by_image_category, R.ENGAGEMENT_BY_IMAGE_CATEGORY_SQL),
    "tokenize": (jobs.tokenize, R.TOKENIZE_SQL),
    "token_counts": (jobs.token_counts, R.TOKEN_COUNTS_SQL),
    "top_tokens": (jobs.top_tokens, R.TOP_TOKENS_SQL),
    "top_tokens_full_corpus": (jobs.top_tokens_full_corpus, R.TOP_TOKENS_FULL_CORPUS_SQL),
    "top_tokens_per_channel": (jobs.top_tokens_per_channel, R.TOP_TOKENS_PER_CHANNEL_SQL),
    "sample_texts": (jobs.sample_texts, R.SAMPLE_TEXTS_SQL),
    "check_stg_message_id_unique": (jobs.check_stg_message_id_unique, R.CHECK_STG_MESSAGE_ID_UNIQUE_SQL),
    "check_negative_views": (jobs.check_negative_views, R.CHECK_NEGATIVE_VIEWS_SQL),
    "check_future_messages": (jobs.check_future_messages, R.CHECK_FUTURE_MESSAGES_SQL),
    "check_detection_message_id_unique": (jobs.check_detection_message_id_unique, R.CHECK_DETECTION_MESSAGE_ID_UNIQUE_SQL),
    "quality_report": (jobs.quality_report, R.QUALITY_REPORT_SQL),
    "normalize_messages": (jobs.normalize_messages, R.NORMALIZE_MESSAGES_SQL),
    "collect_channel_posts": (jobs.collect_channel_posts, R.COLLECT_CHANNEL_POSTS_SQL),
    "latest_per_channel": (jobs.latest_per_channel, R.LATEST_PER_CHANNEL_SQL),
    "new_fetched_posts": (jobs.new_fetched_posts, R.NEW_FETCHED_POSTS_SQL),
    "quarantine_lake_records": (jobs.quarantine_lake_records, R.QUARANTINE_LAKE_RECORDS_SQL),
    "media_path_mismatch": (jobs.media_path_mismatch, R.MEDIA_PATH_MISMATCH_SQL),
    "read_images": (jobs.read_images, R.READ_IMAGES_SQL),
    "pending_media": (jobs.pending_media, R.PENDING_MEDIA_SQL),
    "orphan_images": (jobs.orphan_images, R.ORPHAN_IMAGES_SQL),
    "shared_message_ids": (jobs.shared_message_ids, R.SHARED_MESSAGE_IDS_SQL),
    "recollection_report": (jobs.recollection_report, R.RECOLLECTION_REPORT_SQL),
    "image_coverage_by_channel": (jobs.image_coverage_by_channel, R.IMAGE_COVERAGE_BY_CHANNEL_SQL),
    "collection_lag": (jobs.collection_lag, R.COLLECTION_LAG_SQL),
    "channel_titles": (jobs.channel_titles, R.CHANNEL_TITLES_SQL),
    "api_request_volume": (jobs.api_request_volume, R.API_REQUEST_VOLUME_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = spark_rows(job(spark, root))
    want = duck_rows(duck_for(root), sql)
    assert_same_rows(got, want)
