"""Every job with reference SQL returns the rows its SQL states, on the sf0.01 and odd tables."""

import pytest

import helpers
from tidewell.plans import employees, flights, models, reviews, runs, stream_jobs
from tidewell.plans.reference_sql import reference_sql

JOBS = {
    "conform_flights": flights.conform_flights_job,
    "clean_flights": flights.clean_flights_job,
    "calendar_parts": flights.calendar_parts_job,
    "silver_refresh": flights.silver_refresh,
    "silver_upsert_batches": flights.silver_upsert_batches,
    "zorder_silver": flights.zorder_silver,
    "airport_delay_mart": flights.airport_delay_mart,
    "airline_delay_mart": flights.airline_delay_mart,
    "hourly_delay_mart": flights.hourly_delay_mart,
    "seasonal_delay_mart": flights.seasonal_delay_mart,
    "route_delay_mart": flights.route_delay_mart,
    "weekday_delay_mart": flights.weekday_delay_mart,
    "rush_hour_delay_mart": flights.rush_hour_delay_mart,
    "late_flights_by_airline_season": flights.late_flights_by_airline_season,
    "gold_marts_refresh": flights.gold_marts_refresh,
    "export_quality_report": flights.export_quality_report,
    "flight_version_history": flights.flight_version_history,
    "delay_history_features": flights.delay_history_features,
    "delay_linear_fit": flights.delay_linear_fit,
    "bronze_snapshot_as_of": flights.bronze_snapshot_as_of,
    "bronze_load_history": flights.bronze_load_history,
    "compact_bronze": flights.compact_bronze,
    "category_index": models.category_index,
    "department_stats": employees.department_stats,
    "department_report": employees.department_report,
    "department_report_cached": employees.department_report_cached,
    "employee_csv_roundtrip": employees.employee_csv_roundtrip,
    "run_history_latest": runs.run_history_latest,
    "run_log_jsonl_roundtrip": runs.run_log_jsonl_roundtrip,
    "run_log_speedup": runs.run_log_speedup,
    "model_history_latest": runs.model_history_latest,
    "review_sequence_ids": reviews.review_sequence_ids,
    "review_csv_roundtrip": reviews.review_csv_roundtrip,
    "text_vocabulary": reviews.text_vocabulary,
    "tfidf_vectors": reviews.tfidf_vectors,
    "decode_review_stream": stream_jobs.decode_review_stream,
    "bad_message_quarantine": stream_jobs.bad_message_quarantine,
    "rating_counts": stream_jobs.rating_counts,
    "review_table_from_topic": stream_jobs.review_table_from_topic,
    "review_rating_by_category": stream_jobs.review_rating_by_category,
}

SQL = reference_sql()


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    helpers.assert_same_rows(JOBS[name](spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", ["conform_flights", "silver_refresh", "airline_delay_mart", "department_report",
                                  "run_history_latest", "run_log_speedup", "route_delay_mart",
                                  "weekday_delay_mart", "rush_hour_delay_mart",
                                  "review_csv_roundtrip", "decode_review_stream",
                                  "bad_message_quarantine", "text_vocabulary",
                                  "review_rating_by_category", "review_table_from_topic", "silver_upsert_batches", "gold_marts_refresh", "model_history_latest", "tfidf_vectors", "export_quality_report", "flight_version_history", "delay_history_features"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    helpers.assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])
