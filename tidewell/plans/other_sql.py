"""Reference SQL of the employee, run-log, review and review-stream jobs (DuckDB dialect).

Tables are registered as views under their names. Review messages are
decoded with DuckDB's JSON functions, independently of the Spark decoder.
"""

from __future__ import annotations

from tidewell.plans.runs import CHART_ORDER

DEPARTMENT_STATS_SQL = """
SELECT department, avg(salary) AS avg_salary, max(performance_score) AS max_score,
       CAST(avg(age) AS DOUBLE) AS avg_age, CAST(count(*) AS BIGINT) AS employees
FROM employee_roster GROUP BY department
"""

DEPARTMENT_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_score DESC NULLS LAST, department ASC NULLS LAST) AS INTEGER) AS position,
       department, avg_salary, max_score, avg_age
FROM ({DEPARTMENT_STATS_SQL}) g WHERE avg_salary > 70000
"""

EMPLOYEE_CSV_ROUNDTRIP_SQL = "SELECT emp_id, age, salary, department, join_date, performance_score FROM employee_roster"

_LABELS = ", ".join(f"'{x}'" for x in CHART_ORDER)

RUN_HISTORY_LATEST_SQL = f"""
WITH l AS (
    SELECT *, coalesce(nullif(experiment, ''), CASE WHEN optimize THEN 'opt' ELSE 'base' END) AS label FROM run_log
),
latest AS (SELECT label, max(line_no) AS line_no FROM l GROUP BY label),
picked AS (SELECT l.*, list_position([{_LABELS}], l.label) AS slot FROM l JOIN latest USING (label, line_no))
SELECT CAST(row_number() OVER (ORDER BY slot) AS INTEGER) AS position, label AS experiment,
       duration_sec, driver_ram_delta_mb, result_rows, ts_utc, line_no
FROM picked WHERE slot IS NOT NULL AND slot > 0
"""

RUN_LOG_JSONL_ROUNDTRIP_SQL = """
SELECT line_no, experiment, optimize, hdfs_url, shuffle_partitions, repartition, duration_sec,
       driver_ram_delta_mb, result_rows, ts_utc FROM run_log
"""

RUN_LOG_SPEEDUP_SQL = """
SELECT hdfs_url, plain_runs, optimized_runs, plain_duration_sec, optimized_duration_sec,
       CASE WHEN optimized_duration_sec <> 0 THEN plain_duration_sec / optimized_duration_sec END AS speedup
FROM (
    SELECT hdfs_url,
           CAST(count(*) FILTER (WHERE NOT optimize) AS BIGINT) AS plain_runs,
           CAST(count(*) FILTER (WHERE optimize) AS BIGINT) AS optimized_runs,
           arg_max(duration_sec, line_no) FILTER (WHERE NOT optimize) AS plain_duration_sec,
           arg_max(duration_sec, line_no) FILTER (WHERE optimize) AS optimized_duration_sec
    FROM run_log GROUP BY hdfs_url
) p
"""

REVIEW_SEQUENCE_IDS_SQL = "SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS review_id FROM labelled_reviews"

REVIEW_CSV_ROUNDTRIP_SQL = "SELECT line_no, label, title, content FROM labelled_reviews"

_REVIEW_TERMS = r"""
docs AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS review_id,
           CASE WHEN title IS NULL AND content IS NULL THEN NULL ELSE concat_ws('. ', title, content) END AS text
    FROM labelled_reviews
),
toks AS (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs),
tf AS (SELECT review_id, term, count(*) AS tf FROM toks GROUP BY ALL),
totals AS (SELECT term, CAST(sum(tf) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS doc_freq FROM tf GROUP BY term),
vocab AS (SELECT * FROM totals ORDER BY count DESC, term ASC LIMIT 5000)
"""

TEXT_VOCABULARY_SQL = f"""
WITH {_REVIEW_TERMS}
SELECT CAST(row_number() OVER (ORDER BY count DESC, term ASC) AS INTEGER) AS rank, term, count, doc_freq FROM vocab
"""

TFIDF_VECTORS_SQL = f"""
WITH {_REVIEW_TERMS},
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM labelled_reviews),
raw AS (
    SELECT tf.review_id, tf.term, tf.tf * (ln((1 + n.n) / (1 + vocab.doc_freq)) + 1) AS raw
    FROM tf JOIN vocab USING (term) CROSS JOIN n
)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw
"""

_DECODED = """
fields AS (
    SELECT seq, arrived_at, value,
           CASE WHEN json_valid(value) THEN json_type(value) END AS kind,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.text') END AS text_kind,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.review_id') END AS id_kind,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.timestamp') END AS ts_kind,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.product_category') END AS cat_kind
    FROM review_messages
),
decoded AS (
    SELECT seq, arrived_at,
           CASE WHEN id_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.review_id') AS BIGINT) END AS review_id,
           json_extract_string(value, '$.text') AS text,
           TRY_CAST(json_extract_string(value, '$.rating') AS INTEGER) AS rating,
           CASE WHEN ts_kind = 'VARCHAR'
                THEN timezone('UTC', try_strptime(replace(json_extract_string(value, '$.timestamp'), 'T', ' '), '%Y-%m-%d %H:%M:%S'))
                WHEN ts_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN to_timestamp(CAST(json_extract(value, '$.timestamp') AS DOUBLE)) END AS event_time,
           CASE WHEN cat_kind = 'VARCHAR' THEN json_extract_string(value, '$.product_category') END AS product_category
    FROM fields WHERE kind = 'OBJECT' AND text_kind = 'VARCHAR'
),
recent AS (SELECT * FROM decoded ORDER BY seq DESC LIMIT 500)
"""

DECODE_REVIEW_STREAM_SQL = f"WITH {_DECODED} SELECT seq, arrived_at, review_id, text, rating, event_time FROM decoded"

BAD_MESSAGE_QUARANTINE_SQL = f"""
WITH {_DECODED}
SELECT seq, value, CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_json' ELSE 'no_text' END AS reason
FROM fields WHERE kind IS DISTINCT FROM 'OBJECT' OR text_kind IS DISTINCT FROM 'VARCHAR'
"""

REVIEW_RATING_BY_CATEGORY_SQL = f"""
WITH {_DECODED}
SELECT product_category, to_timestamp(floor(epoch(event_time) / 300) * 300) AS time_group,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(rating) AS BIGINT) AS rated_messages,
       avg(rating) AS avg_rating
FROM decoded WHERE product_category IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

_FIGURES = ["train_rows", "test_rows", "rmse", "r2", "mae", "accuracy", "f1", "auc", "reg_param", "elastic_net_param"]
MODEL_HISTORY_LATEST_SQL = f"""
WITH latest AS (
    SELECT * FROM training_records QUALIFY row_number() OVER (PARTITION BY task, model ORDER BY recorded_at DESC, record_no DESC) = 1
),
figures AS (
    SELECT * FROM training_records QUALIFY row_number() OVER (PARTITION BY task, model, run_id, name ORDER BY recorded_at DESC, record_no DESC) = 1
)
SELECT l.task, l.model, l.run_id, timezone('UTC', l.recorded_at) AS recorded_at, l.data_version,
       {', '.join(f"max(f.value) FILTER (f.name = '{c}') AS {c}" for c in _FIGURES)}
FROM latest l JOIN figures f USING (task, model, run_id) GROUP BY ALL
"""

REVIEW_TABLE_SQL = f"""
WITH {_DECODED}
SELECT max(seq) AS seq, review_id, arg_max(struct_pack(t := text), seq).t AS text, arg_max(struct_pack(r := rating), seq).r AS rating,
       arg_max(struct_pack(e := event_time), seq).e AS event_time, min(seq) AS first_seq, CAST(count(*) AS BIGINT) AS deliveries
FROM decoded GROUP BY review_id, CASE WHEN review_id IS NULL THEN seq END
"""

RATING_COUNTS_SQL = f"WITH {_DECODED} SELECT rating, CAST(count(*) AS BIGINT) AS n FROM recent GROUP BY rating"


OTHER_SQL = {
    "department_stats": DEPARTMENT_STATS_SQL,
    "department_report": DEPARTMENT_REPORT_SQL,
    "department_report_cached": DEPARTMENT_REPORT_SQL,
    "employee_csv_roundtrip": EMPLOYEE_CSV_ROUNDTRIP_SQL,
    "run_history_latest": RUN_HISTORY_LATEST_SQL,
    "run_log_jsonl_roundtrip": RUN_LOG_JSONL_ROUNDTRIP_SQL,
    "run_log_speedup": RUN_LOG_SPEEDUP_SQL,
    "review_sequence_ids": REVIEW_SEQUENCE_IDS_SQL,
    "review_csv_roundtrip": REVIEW_CSV_ROUNDTRIP_SQL,
    "text_vocabulary": TEXT_VOCABULARY_SQL,
    "tfidf_vectors": TFIDF_VECTORS_SQL,
    "decode_review_stream": DECODE_REVIEW_STREAM_SQL,
    "bad_message_quarantine": BAD_MESSAGE_QUARANTINE_SQL,
    "rating_counts": RATING_COUNTS_SQL,
    "review_table_from_topic": REVIEW_TABLE_SQL,
    "model_history_latest": MODEL_HISTORY_LATEST_SQL,
    "review_rating_by_category": REVIEW_RATING_BY_CATEGORY_SQL,
}
