"""Every job with a plain-SQL statement of its result equals that SQL, run
in DuckDB over the same input tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, run_sql
from encore.plans import catalog, catalog_sql, feedback, feedback_sql, keywords, keywords_sql
from encore.plans import prepare, prepare_sql, rank, rank_sql

JOBS = [
    (prepare, prepare_sql, "ingest_play_log"),
    (prepare, prepare_sql, "play_log_rejects"),
    (prepare, prepare_sql, "user_dictionary"),
    (prepare, prepare_sql, "artist_dictionary"),
    (prepare, prepare_sql, "encode_plays"),
    (prepare, prepare_sql, "scaled_plays"),
    (prepare, prepare_sql, "scaled_plays_max"),
    (prepare, prepare_sql, "prepare_ratings"),
    (prepare, prepare_sql, "artist_catalog"),
    (prepare, prepare_sql, "catalog_name_conflicts"),
    (rank, rank_sql, "artist_rating_stats"),
    (rank, rank_sql, "artist_popularity"),
    (rank, rank_sql, "min_support_artists"),
    (rank, rank_sql, "other_users_ratings"),
    (rank, rank_sql, "tag_ratings_with_genre"),
    (rank, rank_sql, "candidate_artists"),
    (rank, rank_sql, "unrated_candidates"),
    (rank, rank_sql, "injected_top_k"),
    (rank, rank_sql, "injected_top_k_unrated"),
    (rank, rank_sql, "merge_top_k"),
    (rank, rank_sql, "merge_top_k_dedupe"),
    (feedback, feedback_sql, "feedback_to_rating"),
    (feedback, feedback_sql, "resolve_artist_id"),
    (feedback, feedback_sql, "feedback_rejects"),
    (feedback, feedback_sql, "append_feedback_log"),
    (feedback, feedback_sql, "append_ratings"),
    (feedback, feedback_sql, "upsert_ratings"),
    (feedback, feedback_sql, "playlist_slots"),
    (feedback, feedback_sql, "parse_rating_posts"),
    (feedback, feedback_sql, "rating_post_rejects"),
    (feedback, feedback_sql, "scan_feedback_logs"),
    (catalog, catalog_sql, "resolve_track"),
    (catalog, catalog_sql, "pseudonymize_accounts"),
    (catalog, catalog_sql, "link_accounts_to_listeners"),
    (catalog, catalog_sql, "artist_popularity_by_country"),
    (catalog, catalog_sql, "export_ratings_csv"),
    (catalog, catalog_sql, "export_catalog_csv"),
    (catalog, catalog_sql, "load_catalog"),
    (keywords, keywords_sql, "keyword_counts"),
    (keywords, keywords_sql, "favorite_keywords"),
    (keywords, keywords_sql, "scan_tag_text"),
]

DIRTY = {"ingest_play_log", "play_log_rejects", "user_dictionary", "artist_dictionary",
         "scaled_plays", "prepare_ratings", "artist_catalog", "catalog_name_conflicts",
         "injected_top_k", "feedback_rejects", "upsert_ratings", "playlist_slots",
         "parse_rating_posts", "rating_post_rejects", "resolve_track", "export_catalog_csv",
         "keyword_counts", "link_accounts_to_listeners", "artist_popularity_by_country"}


@pytest.mark.parametrize("module,sql_module,name", JOBS, ids=[j[2] for j in JOBS])
def test_small_tables(spark, small, module, sql_module, name):
    got = getattr(module, name)(spark, small).toPandas()
    assert_same_rows(got, run_sql(small, getattr(sql_module, name.upper() + "_SQL")))


@pytest.mark.parametrize("module,sql_module,name", [j for j in JOBS if j[2] in DIRTY],
                         ids=[j[2] for j in JOBS if j[2] in DIRTY])
def test_odd_tables(spark, odd, module, sql_module, name):
    got = getattr(module, name)(spark, odd).toPandas()
    assert_same_rows(got, run_sql(odd, getattr(sql_module, name.upper() + "_SQL")))


def test_prepare_dataset_returns_ratings_and_replaces_tables(spark, small):
    first = prepare.prepare_dataset(spark, small).toPandas()
    second = prepare.prepare_dataset(spark, small).toPandas()
    expected = run_sql(small, prepare_sql.PREPARE_RATINGS_SQL)
    assert_same_rows(first, expected)
    assert_same_rows(second, expected)
    ready = prepare.prepared(spark, small)
    for name, sql in [("catalog", prepare_sql.ARTIST_CATALOG_SQL),
                      ("users", prepare_sql.USER_DICTIONARY_SQL),
                      ("artists", prepare_sql.ARTIST_DICTIONARY_SQL),
                      ("scaled", prepare_sql.SCALED_PLAYS_SQL),
                      ("play_log_rejects", prepare_sql.PLAY_LOG_REJECTS_SQL)]:
        assert_same_rows(ready.table(spark, name).toPandas(), run_sql(small, sql))
