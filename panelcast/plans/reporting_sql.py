"""Reference SQL (DuckDB dialect) for the reconciliation, evaluation and
tuning-log jobs."""

from panelcast.plans.cleaning_sql import VALID_DATE

_VALID = f"""valid AS (
  SELECT *, {VALID_DATE} AS d, CAST(date_trunc('month', {VALID_DATE}) AS DATE) AS period
  FROM case_reports WHERE cd_municipio IS NOT NULL AND ({VALID_DATE}) IS NOT NULL
)"""

VALIDATE_DELIVERIES_SQL = """
WITH listed AS (SELECT DISTINCT src_file, cd_regional, declared_rows FROM deliveries),
actual AS (SELECT src_file, count(*) AS actual_rows FROM case_reports GROUP BY src_file),
files AS (SELECT src_file FROM listed UNION SELECT src_file FROM actual)
SELECT f.src_file, l.cd_regional, l.declared_rows, CAST(coalesce(a.actual_rows, 0) AS BIGINT) AS actual_rows,
  CASE WHEN l.src_file IS NULL THEN 'not_in_manifest'
       WHEN coalesce(a.actual_rows, 0) = 0 AND l.declared_rows > 0 THEN 'never_arrived'
       WHEN coalesce(a.actual_rows, 0) <> l.declared_rows THEN 'count_mismatch'
       ELSE 'ok' END AS status
FROM files f LEFT JOIN listed l USING (src_file) LEFT JOIN actual a USING (src_file)
"""

_COUNTS = ("qntd_casos, qntd_hospitalizacao, qntd_resultado_soro, qntd_resultado_ns1, qntd_resultado_pcr, "
           "qntd_auctone, qntd_febre, qntd_vomito, qntd_nausea, qntd_sangramento")
_WEATHER = "precipitacao_total_mensal, temp_media_mensal, vento_vlc_media_mensal"

DUPLICATE_KEYS_SQL = f"""
WITH {_VALID},
v AS (SELECT cd_municipio, cd_unidade, period, count(*) AS n
      FROM valid GROUP BY cd_municipio, cd_unidade, period, {_COUNTS}, {_WEATHER})
SELECT k.cd_municipio, k.cd_unidade, k.period, CAST(k.n_lines AS BIGINT) AS n_lines,
       CAST((SELECT count(*) FROM v WHERE v.cd_municipio = k.cd_municipio AND v.cd_unidade IS NOT DISTINCT FROM k.cd_unidade
             AND v.period = k.period) AS BIGINT) AS n_versions,
       k.first_line_no, k.last_line_no
FROM (SELECT cd_municipio, cd_unidade, period, count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
      FROM valid GROUP BY 1, 2, 3) k
WHERE k.n_lines >= 2
"""

REVISION_HISTORY_SQL = f"""
WITH {_VALID}
SELECT cd_municipio, cd_unidade, period, CAST(count(*) AS BIGINT) AS n_lines,
  arg_min_null(qntd_casos, (received_at, line_no)) AS first_cases,
  arg_max_null(qntd_casos, (received_at, line_no)) AS final_cases,
  min(received_at) AS first_received_at, max(received_at) AS final_received_at
FROM valid GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

REPORTING_DELAY_PROFILE_SQL = f"""
WITH {_VALID},
f AS (SELECT cd_municipio, cd_unidade, period, min(received_at) AS first_at,
             arg_min_null(qntd_casos, (received_at, line_no)) AS cases
      FROM valid GROUP BY 1, 2, 3)
SELECT period,
  CAST((year(first_at AT TIME ZONE 'UTC') * 12 + month(first_at AT TIME ZONE 'UTC')) - (year(period) * 12 + month(period)) AS INTEGER) AS delay_months,
  CAST(count(*) AS BIGINT) AS n_keys, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases
FROM f GROUP BY 1, 2
"""

_SCORED = """d AS (SELECT DISTINCT run_id, cd_municipio, dt_notificacao, actual, predicted FROM forecasts),
s AS (SELECT run_id, cd_municipio, dt_notificacao, CAST(actual AS DOUBLE) AS y,
             CASE WHEN predicted < 0 THEN 0.0 ELSE predicted END AS p
      FROM d WHERE predicted IS NOT NULL AND NOT isnan(predicted))"""

_R2 = "CASE WHEN count(*) < 2 THEN NULL WHEN sum((y - ym) ^ 2) = 0 THEN CASE WHEN sum((p - y) ^ 2) = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sum((p - y) ^ 2) / sum((y - ym) ^ 2) END"

CLIP_PREDICTIONS_SQL = """
SELECT DISTINCT run_id, cd_municipio, dt_notificacao, actual,
  CASE WHEN NOT isnan(predicted) AND predicted < 0 THEN 0.0 ELSE predicted END AS predicted
FROM forecasts
"""

REGRESSION_METRICS_SQL = f"""
WITH {_SCORED},
m AS (SELECT *, avg(y) OVER (PARTITION BY run_id) AS ym FROM s)
SELECT run_id, CAST(count(*) AS BIGINT) AS n, avg((p - y) ^ 2) AS mse, avg(abs(p - y)) AS mae, {_R2} AS r2
FROM m GROUP BY run_id
"""

_RUN_METRICS = f"""{_SCORED},
m AS (SELECT *, avg(y) OVER (PARTITION BY run_id) AS ym FROM s),
rm AS (SELECT run_id, CAST(count(*) AS BIGINT) AS n, avg((p - y) ^ 2) AS mse, avg(abs(p - y)) AS mae, {_R2} AS r2
       FROM m GROUP BY run_id),
lab AS (SELECT r.run_id, r.study_id, r.started_at, lower(regexp_replace(trim(r.model), '\\s+', ' ', 'g')) AS model,
               rm.n, rm.mse, rm.mae, rm.r2
        FROM model_runs r JOIN rm USING (run_id))"""

MODEL_LEADERBOARD_SQL = f"""
WITH {_RUN_METRICS},
ord AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY study_id ORDER BY started_at, run_id) AS INTEGER) AS run_order FROM model_runs)
SELECT study_id, run_id, model, run_order, n, mse, mae, r2 FROM lab JOIN ord USING (run_id)
"""

BEST_MODEL_PER_STUDY_SQL = f"""
WITH {_RUN_METRICS},
r AS (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY mse, started_at, run_id) AS rk,
             count(*) OVER (PARTITION BY study_id) AS n_runs FROM lab)
SELECT study_id, run_id, model, mse, r2, CAST(n_runs AS BIGINT) AS n_runs FROM r WHERE rk = 1
"""

MODEL_LABEL_SUMMARY_SQL = f"""
WITH {_RUN_METRICS},
r AS (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY mse, started_at, run_id) AS rk FROM lab)
SELECT model, CAST(count(*) AS BIGINT) AS n_runs, avg(mse) AS mean_mse, avg(r2) AS mean_r2,
       CAST(count(*) FILTER (WHERE rk = 1) AS BIGINT) AS wins
FROM r GROUP BY model
"""

FORECAST_BY_PERIOD_SQL = f"""
WITH {_SCORED}
SELECT run_id, dt_notificacao, CAST(count(*) AS BIGINT) AS n, avg(y) AS mean_actual, avg(p) AS mean_predicted
FROM s GROUP BY 1, 2
"""

METRICS_BY_ENTITY_SQL = f"""
WITH {_SCORED}
SELECT run_id, cd_municipio, CAST(count(*) AS BIGINT) AS n, avg((p - y) ^ 2) AS mse, avg(abs(p - y)) AS mae,
       CAST(sum(y) AS BIGINT) AS total_actual
FROM s GROUP BY 1, 2
"""

WORST_ENTITIES_TOPK_SQL = f"""
WITH {_SCORED},
e AS (SELECT run_id, cd_municipio, avg(abs(p - y)) AS mae FROM s GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY mae DESC, cd_municipio) AS INTEGER) AS rank FROM e)
SELECT run_id, rank, cd_municipio, mae FROM r WHERE rank <= 10
"""

FORECAST_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT run_id, cd_municipio, dt_notificacao, actual, predicted FROM forecasts),
raw AS (SELECT run_id, count(*) AS n_raw FROM forecasts GROUP BY run_id),
pr AS (SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE predicted IS NULL) AS n_null,
              count(*) FILTER (WHERE isnan(predicted)) AS n_nan,
              count(*) FILTER (WHERE NOT isnan(predicted) AND predicted < 0) AS n_negative FROM d GROUP BY run_id),
pairs AS (SELECT DISTINCT run_id, cd_municipio, dt_notificacao FROM d),
rp AS (SELECT run_id, count(*) AS n_pairs FROM pairs GROUP BY run_id),
sp AS (SELECT study_id, count(*) AS n_pairs FROM (SELECT DISTINCT r.study_id, cd_municipio, dt_notificacao
                                                  FROM pairs JOIN model_runs r USING (run_id)) GROUP BY study_id)
SELECT r.run_id, CAST(coalesce(pr.n_rows, 0) AS BIGINT) AS n_rows,
  CAST(coalesce(raw.n_raw, 0) - coalesce(pr.n_rows, 0) AS BIGINT) AS n_repeated,
  CAST(coalesce(pr.n_null, 0) AS BIGINT) AS n_null, CAST(coalesce(pr.n_nan, 0) AS BIGINT) AS n_nan,
  CAST(coalesce(pr.n_negative, 0) AS BIGINT) AS n_negative,
  CAST(coalesce(sp.n_pairs, 0) - coalesce(rp.n_pairs, 0) AS BIGINT) AS n_missing
FROM model_runs r LEFT JOIN pr USING (run_id) LEFT JOIN raw USING (run_id) LEFT JOIN rp USING (run_id)
LEFT JOIN sp ON sp.study_id = r.study_id
"""

COMPARISON_SERIES_SQL = """
WITH d AS (SELECT DISTINCT run_id, cd_municipio, dt_notificacao, actual,
                  CASE WHEN NOT isnan(predicted) AND predicted < 0 THEN 0.0 ELSE predicted END AS predicted FROM forecasts),
c AS (SELECT study_id, run_id, family || '_' || CASE WHEN tuned THEN 'tuned' ELSE 'baseline' END AS cls,
             row_number() OVER (PARTITION BY study_id, family || '_' || CASE WHEN tuned THEN 'tuned' ELSE 'baseline' END
                                ORDER BY started_at DESC, run_id DESC) AS rk
      FROM model_runs),
k AS (SELECT * FROM c WHERE rk = 1 AND cls IN ('forest_baseline', 'forest_tuned', 'boosting_baseline', 'boosting_tuned')),
x AS (SELECT k.study_id, k.cls, d.* FROM d JOIN k USING (run_id))
SELECT study_id, cd_municipio, dt_notificacao, max(actual) AS actual,
  max(predicted) FILTER (WHERE cls = 'forest_baseline') AS forest_baseline,
  max(predicted) FILTER (WHERE cls = 'forest_tuned') AS forest_tuned,
  max(predicted) FILTER (WHERE cls = 'boosting_baseline') AS boosting_baseline,
  max(predicted) FILTER (WHERE cls = 'boosting_tuned') AS boosting_tuned
FROM x GROUP BY 1, 2, 3
"""

_CANDIDATES = """t AS (SELECT DISTINCT * FROM tuning_trials),
c AS (SELECT run_id, candidate_no, CAST(count(DISTINCT fold_no) AS BIGINT) AS n_folds,
             CASE WHEN count(*) FILTER (WHERE r2 IS NULL) = 0 THEN avg(r2) END AS mean_r2,
             CASE WHEN count(*) FILTER (WHERE r2 IS NULL) = 0 THEN stddev_pop(r2) END AS std_r2,
             arg_min(params, fold_no) AS params
      FROM t GROUP BY 1, 2),
rk AS (SELECT run_id, candidate_no,
              CAST(row_number() OVER (PARTITION BY run_id ORDER BY mean_r2 DESC, candidate_no) AS INTEGER) AS rank
       FROM c WHERE mean_r2 IS NOT NULL)"""

BEST_CANDIDATE_SQL = f"""
WITH {_CANDIDATES}
SELECT c.run_id, c.candidate_no, c.mean_r2, c.n_folds, c.params FROM c JOIN rk USING (run_id, candidate_no) WHERE rk.rank = 1
"""

CANDIDATE_RANKING_SQL = f"""
WITH {_CANDIDATES}
SELECT c.run_id, c.candidate_no, c.n_folds, c.mean_r2, c.std_r2, rk.rank FROM c LEFT JOIN rk USING (run_id, candidate_no)
"""

TRIAL_LOG_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM tuning_trials),
raw AS (SELECT run_id, count(*) AS n_raw FROM tuning_trials GROUP BY run_id),
c AS (SELECT run_id, candidate_no, count(DISTINCT fold_no) AS folds FROM t GROUP BY 1, 2),
cm AS (SELECT run_id, count(*) AS n_candidates,
              count(*) FILTER (WHERE folds < (SELECT max(folds) FROM c c2 WHERE c2.run_id = c.run_id)) AS n_incomplete
       FROM c GROUP BY run_id),
r AS (SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE r2 IS NULL) AS n_failed FROM t GROUP BY run_id)
SELECT r.run_id, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(raw.n_raw - r.n_rows AS BIGINT) AS n_repeated,
  CAST(r.n_failed AS BIGINT) AS n_failed, CAST(cm.n_candidates AS BIGINT) AS n_candidates,
  CAST(cm.n_incomplete AS BIGINT) AS n_incomplete,
  coalesce(mr.finished_at IS NULL, true) AS crashed
FROM r JOIN raw USING (run_id) JOIN cm USING (run_id) LEFT JOIN model_runs mr USING (run_id)
"""

FORECAST_PEAKS_SQL = """
WITH monthly AS (
  SELECT run_id, CAST(year(dt_notificacao) AS INTEGER) AS year, CAST(month(dt_notificacao) AS INTEGER) AS month,
         CAST(sum(actual) AS BIGINT) AS actual, sum(greatest(predicted, 0.0)) AS predicted
  FROM (SELECT DISTINCT * FROM forecasts) WHERE predicted IS NOT NULL AND NOT isnan(predicted) GROUP BY 1, 2, 3
),
top AS (
  SELECT run_id, year, CAST(count(*) AS INTEGER) AS n_months,
         (list(month ORDER BY actual DESC, month))[1] AS peak_month,
         (list(month ORDER BY predicted DESC, month))[1] AS predicted_peak_month
  FROM monthly GROUP BY 1, 2
)
SELECT t.*, m.actual AS peak_actual, m.predicted AS peak_predicted,
       CASE WHEN m.actual <> 0 THEN m.predicted / m.actual END AS size_ratio
FROM top t JOIN monthly m ON m.run_id = t.run_id AND m.year = t.year AND m.month = t.peak_month
"""

# As of 2024-12; every key's current line is looked up anew for each delay.
NOWCAST_CASES_SQL = f"""
WITH {_VALID},
lines AS (
  SELECT *, year(period) * 12 + month(period) AS p, year(received_at) * 12 + month(received_at) AS r,
         coalesce(qntd_casos, 0) AS cases, 2024 * 12 + 12 AS last FROM valid
),
known AS (
  SELECT p, late AS d, last, sum(cases) AS cases FROM (
    SELECT p, late, last, arg_max(cases, (received_at, line_no)) AS cases
    FROM lines JOIN range(25) AS delays(late) ON r <= p + late GROUP BY p, late, last, cd_municipio, cd_unidade)
  GROUP BY p, late, last
),
growth AS (
  SELECT d, CASE WHEN coalesce(low, 0) = 0 THEN 1.0 ELSE coalesce(high, 0) / low END AS g FROM (
    SELECT d, (SELECT sum(cases) FROM known k WHERE k.d = s.d AND p + s.d + 1 <= last) AS low,
              (SELECT sum(cases) FROM known k WHERE k.d = s.d + 1 AND p + s.d + 1 <= last) AS high
    FROM range(24) AS s(d))
),
reported AS (
  SELECT period, last - p AS age, CAST(sum(cases) AS BIGINT) AS reported FROM (
    SELECT period, p, last, arg_max(cases, (received_at, line_no)) AS cases
    FROM lines WHERE r <= last AND p <= last GROUP BY period, p, last, cd_municipio, cd_unidade)
  GROUP BY 1, 2
),
final AS (
  SELECT period, CAST(sum(cases) AS BIGINT) AS final_cases FROM (
    SELECT period, arg_max(cases, (received_at, line_no)) AS cases FROM lines GROUP BY period, cd_municipio, cd_unidade)
  GROUP BY 1
)
SELECT period, CAST(age AS INTEGER) AS age, reported,
       reported * coalesce((SELECT product(g) FROM growth WHERE d >= age), 1.0) AS estimate, final_cases
FROM reported JOIN final USING (period)
"""
