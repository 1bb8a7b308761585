"""Every query that has a plain-SQL statement returns the same rows as that
statement run by DuckDB, on the regular tables and on the odd ones."""

import pytest

from listing_analytics.plans import catalog, counts, enrich, models
from tests.helpers import bag, sql_rows

PAIRS = {
    "fill_text_defaults": (catalog.fill_text_defaults, catalog.FILL_TEXT_DEFAULTS_SQL),
    "fill_numeric_defaults": (catalog.fill_numeric_defaults, catalog.FILL_NUMERIC_DEFAULTS_SQL),
    "fill_array_defaults": (catalog.fill_array_defaults, catalog.FILL_ARRAY_DEFAULTS_SQL),
    "description_joined": (catalog.description_joined, catalog.DESCRIPTION_JOINED_SQL),
    "clean_title": (catalog.clean_title, catalog.CLEAN_TITLE_SQL),
    "clean_description": (catalog.clean_description, catalog.CLEAN_DESCRIPTION_SQL),
    "clean_feature_text": (catalog.clean_feature_text, catalog.CLEAN_FEATURE_TEXT_SQL),
    "clean_listings": (catalog.clean_listings, catalog.CLEAN_LISTINGS_SQL),
    "category_counts": (catalog.category_counts, catalog.CATEGORY_COUNTS_SQL),
    "top_categories": (catalog.top_categories, catalog.TOP_CATEGORIES_SQL),
    "known_category_listings": (catalog.known_category_listings, catalog.KNOWN_CATEGORY_LISTINGS_SQL),
    "numeric_summary": (catalog.numeric_summary, catalog.NUMERIC_SUMMARY_SQL),
    "distinct_titles": (catalog.distinct_titles, catalog.DISTINCT_TITLES_SQL),
    "listings_per_store": (catalog.listings_per_store, catalog.LISTINGS_PER_STORE_SQL),
    "category_price_summary": (catalog.category_price_summary, catalog.CATEGORY_PRICE_SUMMARY_SQL),
    "trust_score": (enrich.trust_score, enrich.TRUST_SCORE_SQL),
    "conversion_label": (enrich.conversion_label, enrich.CONVERSION_LABEL_SQL),
    "description_length": (enrich.description_length, enrich.DESCRIPTION_LENGTH_SQL),
    "category_index": (enrich.category_index, enrich.CATEGORY_INDEX_SQL),
    "listing_quality_flags": (enrich.listing_quality_flags, enrich.LISTING_QUALITY_FLAGS_SQL),
    "hi_res_image_check": (enrich.hi_res_image_check, enrich.HI_RES_IMAGE_CHECK_SQL),
    "metadata_range_validation": (enrich.metadata_range_validation, enrich.METADATA_RANGE_VALIDATION_SQL),
    "store_trust_summary": (enrich.store_trust_summary, enrich.STORE_TRUST_SUMMARY_SQL),
    "category_trust_profile": (enrich.category_trust_profile, enrich.CATEGORY_TRUST_PROFILE_SQL),
    "title_tokens": (enrich.title_tokens, enrich.TITLE_TOKENS_SQL),
    "title_bigrams": (enrich.title_bigrams, enrich.TITLE_BIGRAMS_SQL),
    "title_bigram_vocabulary": (enrich.title_bigram_vocabulary, enrich.TITLE_BIGRAM_VOCABULARY_SQL),
    "next_word_suggestions": (enrich.next_word_suggestions, enrich.NEXT_WORD_SUGGESTIONS_SQL),
    "feature_vectors": (enrich.feature_vectors, enrich.FEATURE_VECTORS_SQL),
    "scaled_features": (enrich.scaled_features, enrich.SCALED_FEATURES_SQL),
    "duplicate_listing_report": (enrich.duplicate_listing_report, enrich.DUPLICATE_LISTING_REPORT_SQL),
    "word_frequency": (counts.word_frequency, counts.WORD_FREQUENCY_SQL),
    "word_total": (counts.word_total, counts.WORD_TOTAL_SQL),
    "top_words": (counts.top_words, counts.TOP_WORDS_SQL),
    "merge_count_lines": (counts.merge_count_lines, counts.MERGE_COUNT_LINES_SQL),
    "outcome_labels": (models.outcome_labels, models.OUTCOME_LABELS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_query_equals_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    query, sql = PAIRS[name]
    assert bag(query(spark, tables).collect()) == bag(sql_rows(tables, sql))
