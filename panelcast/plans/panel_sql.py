"""Reference SQL (DuckDB dialect) for the jobs that start from the monthly panel.

Every query opens with the panel CTE chain of
:data:`panelcast.plans.cleaning_sql.PANEL_CTES` and then states its own result.
"""

from panelcast.plans.cleaning_sql import PANEL_CTES, VALID_DATE

_W = "OVER (PARTITION BY cd_municipio ORDER BY period"
_LAGGED = [
    ("qntd_casos", "qntd_casos"),
    ("precipitacao", "precipitacao_total_mensal"),
    ("temp_media", "temp_media_mensal"),
    ("vento_media", "vento_vlc_media_mensal"),
]


def _lags(lags=(1, 2, 3, 4, 6, 12), cols=_LAGGED) -> str:
    return ",\n  ".join(
        f"CAST(lag({src}, {k}) {_W}) AS DOUBLE) AS {p}_lag{k}" for k in lags for p, src in cols
    )


def _means(windows=(3, 6), cols=_LAGGED) -> str:
    return ",\n  ".join(
        f"CASE WHEN count({src}) {_W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) = {w} "
        f"THEN avg(CAST({src} AS DOUBLE)) {_W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) END AS {p}_rm{w}"
        for w in windows for p, src in cols
    )


def _with(body: str) -> str:
    return f"WITH {PANEL_CTES},\n{body}"


ZERO_SHARE_SQL = "WITH " + PANEL_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) AS zero_count, "
    f"100.0 * count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_pct FROM panel HAVING count(*) > 0"
    for c in [
        "qntd_casos", "qntd_hospitalizacao", "qntd_resultado_soro", "qntd_resultado_ns1", "qntd_resultado_pcr",
        "qntd_auctone", "qntd_febre", "qntd_vomito", "qntd_nausea", "qntd_sangramento",
        "precipitacao_total_mensal", "temp_media_mensal", "vento_vlc_media_mensal",
    ]
)

PERIOD_TOTALS_SQL = _with(
    "x AS (SELECT 1)\nSELECT period, CAST(coalesce(sum(qntd_casos), 0) AS BIGINT) AS cases FROM panel GROUP BY period"
)

SYMPTOM_SHARES_SQL = _with("""
s AS (SELECT sum(qntd_casos) AS total, sum(qntd_febre) AS fever, sum(qntd_vomito) AS vomit,
             sum(qntd_nausea) AS nausea, sum(qntd_sangramento) AS bleeding FROM panel),
parts AS (
  SELECT 'fever' AS symptom, CAST(fever AS BIGINT) AS cases, 100.0 * fever / total AS pct FROM s WHERE total <> 0
  UNION ALL SELECT 'vomit', CAST(vomit AS BIGINT), 100.0 * vomit / total FROM s WHERE total <> 0
  UNION ALL SELECT 'nausea', CAST(nausea AS BIGINT), 100.0 * nausea / total FROM s WHERE total <> 0
  UNION ALL SELECT 'bleeding', CAST(bleeding AS BIGINT), 100.0 * bleeding / total FROM s WHERE total <> 0
  UNION ALL SELECT 'other', CAST(NULL AS BIGINT),
     greatest(0.0, 100.0 - (coalesce(100.0 * fever / total, 0) + coalesce(100.0 * vomit / total, 0)
                            + coalesce(100.0 * nausea / total, 0) + coalesce(100.0 * bleeding / total, 0)))
     FROM s WHERE total <> 0
),
kept AS (SELECT * FROM parts WHERE pct >= 0.1)
SELECT symptom, cases, pct AS pct_of_total, 100.0 * pct / sum(pct) OVER () AS pct_of_slices FROM kept
""")


def _corr_matrix(cols: list[str], source: str) -> str:
    rows = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if a <= b else (b, a)
            expr = (
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN {'1.0' if a == b else f'corr({y}, {x})'} END"
            )
            rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr FROM {source}")
    return "\nUNION ALL\n".join(rows)


_CLIMATE = ["qntd_casos", "precipitacao_total_mensal", "temp_media_mensal", "vento_vlc_media_mensal"]

CLIMATE_CORRELATION_SQL = _with("x AS (SELECT 1)\n" + _corr_matrix(_CLIMATE, "panel"))

_LAG_NAMES = [f"{p}_lag{k}" for k in (3, 4) for p, _ in _LAGGED]

LAGGED_CORRELATION_SQL = _with(
    f"""lagged AS (
  SELECT qntd_casos, precipitacao_total_mensal, temp_media_mensal, vento_vlc_media_mensal,
  {_lags((3, 4))}
  FROM panel
),
complete AS (SELECT * FROM lagged WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _CLIMATE + _LAG_NAMES)})
"""
    + _corr_matrix(_CLIMATE + _LAG_NAMES, "complete")
)

MONTHLY_BOX_STATS_SQL = _with("""
v AS (SELECT CAST(month(period) AS INTEGER) AS month, CAST(qntd_casos AS DOUBLE) AS v FROM panel WHERE qntd_casos IS NOT NULL),
q AS (SELECT month, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY month),
b AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT b.month, least(min(v.v) FILTER (WHERE v.v >= lo), any_value(q1)) AS whisker_low,
             greatest(max(v.v) FILTER (WHERE v.v <= hi), any_value(q3)) AS whisker_high
      FROM v JOIN b USING (month) GROUP BY b.month)
SELECT b.month, CAST(b.n AS BIGINT) AS n, b.q1, b.median, b.q3, w.whisker_low, w.whisker_high,
       CAST((SELECT count(*) FROM v WHERE v.month = b.month AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS BIGINT) AS n_outliers
FROM b JOIN w USING (month)
""")

SEASONALITY_GRID_SQL = _with(
    "x AS (SELECT 1)\nSELECT CAST(year AS INTEGER) AS year, "
    + ", ".join(
        f"CAST(sum(coalesce(qntd_casos, 0)) FILTER (WHERE month = {m}) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
    )
    + " FROM panel GROUP BY year"
)

PANEL_GAPS_SQL = _with("""
g AS (SELECT cd_municipio, min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods
      FROM panel GROUP BY cd_municipio)
SELECT cd_municipio, first_period, last_period, CAST(n_periods AS BIGINT) AS n_periods,
       CAST((year(last_period) * 12 + month(last_period)) - (year(first_period) * 12 + month(first_period)) + 1 - n_periods AS BIGINT) AS n_missing
FROM g WHERE (year(last_period) * 12 + month(last_period)) - (year(first_period) * 12 + month(first_period)) + 1 - n_periods > 0
""")

TOP_ENTITIES_BY_CASES_SQL = _with("""
t AS (SELECT cd_municipio, CAST(coalesce(sum(qntd_casos), 0) AS BIGINT) AS total_cases, CAST(count(*) AS BIGINT) AS n_periods
      FROM panel GROUP BY cd_municipio)
SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, cd_municipio) AS INTEGER) AS rank, cd_municipio, total_cases, n_periods
FROM t ORDER BY total_cases DESC, cd_municipio LIMIT 20
""")

ENTITY_SEASONAL_PROFILE_SQL = _with("""
p AS (SELECT cd_municipio, CAST(month(period) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n,
             avg(CAST(qntd_casos AS DOUBLE)) AS mean_cases
      FROM panel WHERE qntd_casos IS NOT NULL GROUP BY 1, 2)
SELECT cd_municipio, month, n, mean_cases, mean_cases = max(mean_cases) OVER (PARTITION BY cd_municipio) AS is_peak FROM p
""")

APPROX_ENTITIES_PER_MONTH_SQL = f"""
WITH v AS (SELECT cd_municipio, CAST(date_trunc('month', {VALID_DATE}) AS DATE) AS period FROM case_reports
           WHERE cd_municipio IS NOT NULL AND ({VALID_DATE}) IS NOT NULL)
SELECT period, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT cd_municipio) AS BIGINT) AS n_municipios
FROM v GROUP BY period
"""

LAG_FEATURES_SQL = _with(f"x AS (SELECT 1)\nSELECT cd_municipio, period,\n  {_lags()}\nFROM panel")

TRAILING_MEANS_SQL = _with(f"x AS (SELECT 1)\nSELECT cd_municipio, period,\n  {_means()}\nFROM panel")

CYCLICAL_MONTH_SQL = _with(
    "x AS (SELECT 1)\nSELECT cd_municipio, period, sin(2 * pi() * month / 12) AS month_sin, "
    "cos(2 * pi() * month / 12) AS month_cos FROM panel"
)

CASE_HISTORY_COMPARISON_SQL = _with(f"""
h AS (SELECT cd_municipio, period, qntd_casos AS cases,
             lag(qntd_casos, 1) {_W}) AS last_month, lag(qntd_casos, 12) {_W}) AS last_year,
             CASE WHEN count(qntd_casos) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                  THEN avg(CAST(qntd_casos AS DOUBLE)) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS mean3
      FROM panel)
SELECT * FROM h WHERE cases IS NOT NULL AND last_month IS NOT NULL AND last_year IS NOT NULL AND mean3 IS NOT NULL
""")

_POS = "pos_panel AS (SELECT *, row_number() OVER (ORDER BY cd_municipio, period) - 1 AS gpos, count(*) OVER () AS n FROM panel)"
_TIME = """periods AS (SELECT period, row_number() OVER (ORDER BY period) - 1 AS q, count(*) OVER () AS m
             FROM (SELECT DISTINCT period FROM panel)),
time_panel AS (SELECT panel.*, q, m FROM panel JOIN periods USING (period))"""

PANEL_ORDER_SQL = _with(_POS + "\nSELECT cd_municipio, period, CAST(gpos AS BIGINT) AS pos FROM pos_panel")

HOLDOUT_SPLIT_SQL = _with(
    _POS + "\nSELECT cd_municipio, period, CASE WHEN gpos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM pos_panel"
)

HOLDOUT_SPLIT_BY_TIME_SQL = _with(
    _TIME + "\nSELECT cd_municipio, period, CASE WHEN q < floor(0.8 * m) THEN 'train' ELSE 'test' END AS split FROM time_panel"
)


def _folds(source: str, idx: str, total: str, k: int = 5) -> str:
    return f"""folds AS (SELECT CAST(i AS INTEGER) AS fold FROM range({k}) t(i)),
roles AS (
  SELECT fold, cd_municipio, period,
         CASE WHEN {idx} < {total} - ({k} - fold) * ({total} // {k + 1}) THEN 'train'
              WHEN {idx} < {total} - ({k} - fold - 1) * ({total} // {k + 1}) THEN 'test' END AS role
  FROM {source}, folds
)
SELECT * FROM roles WHERE role IS NOT NULL"""


EXPANDING_FOLDS_SQL = _with(_POS + ",\n" + _folds("pos_panel", "gpos", "n"))

EXPANDING_FOLDS_BY_TIME_SQL = _with(_TIME + ",\n" + _folds("time_panel", "q", "m"))

_PANEL_VALUE_COLS = [
    "qntd_casos", "qntd_hospitalizacao", "qntd_resultado_soro", "qntd_resultado_ns1", "qntd_resultado_pcr",
    "qntd_auctone", "qntd_febre", "qntd_vomito", "qntd_nausea", "qntd_sangramento", "precipitacao_total_mensal",
    "temp_media_mensal", "vento_vlc_media_mensal", "year", "month", "has_precipitacao", "has_vento_vlc",
    "has_hospitalizacao", "has_resultado_soro", "has_resultado_ns1", "has_resultado_pcr", "has_auctone", "has_febre",
    "has_vomito", "has_nausea", "has_sangramento",
]
_ALL_FEATURES = _PANEL_VALUE_COLS + [f"{p}_lag{k}" for k in (1, 2, 3, 4, 6, 12) for p, _ in _LAGGED] + [
    f"{p}_rm{w}" for w in (3, 6) for p, _ in _LAGGED
]

COMPLETE_ROWS_SQL = _with(f"""
wide AS (SELECT *,
  {_lags()},
  {_means()}
  FROM panel)
SELECT cd_municipio, period, CAST({len(_ALL_FEATURES)} AS INTEGER) AS n_features FROM wide
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _ALL_FEATURES)}
""")

_BOOST_FEATURES = [c for c in _PANEL_VALUE_COLS if c != "qntd_casos"] + [
    f"{p}_lag{k}" for k in (1, 2, 3, 4, 6, 12) for p, _ in _LAGGED
] + ["qntd_casos_rm3", "qntd_casos_rm6", "month_sin", "month_cos"]

BOOSTING_FEATURES_SQL = _with(f"""
wide AS (SELECT cd_municipio, period, CAST(qntd_casos AS DOUBLE) AS label,
  {', '.join(c for c in _PANEL_VALUE_COLS if c != 'qntd_casos')},
  {_lags()},
  {_means(cols=[('qntd_casos', 'qntd_casos')])},
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
  FROM panel),
complete AS (SELECT * FROM wide WHERE label IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _BOOST_FEATURES)}),
ordered AS (SELECT *, row_number() OVER (ORDER BY cd_municipio, period) - 1 AS gpos, count(*) OVER () AS n FROM complete)
SELECT cd_municipio, period, label, CASE WHEN gpos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
  {', '.join(_BOOST_FEATURES)}
FROM ordered
""")

NAIVE_BASELINES_SQL = _with(f"""
{_POS},
h AS (SELECT cd_municipio, period, qntd_casos AS actual, gpos, n,
        CAST(lag(qntd_casos, 1) {_W}) AS DOUBLE) AS l1, CAST(lag(qntd_casos, 2) {_W}) AS DOUBLE) AS l2,
        CAST(lag(qntd_casos, 12) {_W}) AS DOUBLE) AS l12,
        CASE WHEN count(qntd_casos) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
             THEN avg(CAST(qntd_casos AS DOUBLE)) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS m3
      FROM pos_panel),
t AS (SELECT * FROM h WHERE gpos >= floor(0.8 * n) AND actual IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL
                         AND l12 IS NOT NULL AND m3 IS NOT NULL),
p AS (
  SELECT 'last_month' AS model, actual, l1 AS pred FROM t
  UNION ALL SELECT 'last_year', actual, l12 FROM t
  UNION ALL SELECT 'mean3', actual, m3 FROM t
  UNION ALL SELECT 'drift', actual, 2 * l1 - l2 FROM t
),
c AS (SELECT model, CAST(actual AS DOUBLE) AS y, CASE WHEN pred < 0 THEN 0.0 ELSE pred END AS yhat FROM p),
s AS (SELECT model, count(*) AS n, avg((yhat - y) * (yhat - y)) AS mse, avg(abs(yhat - y)) AS mae,
             sum((yhat - y) * (yhat - y)) AS sse, sum((y - (SELECT avg(y) FROM c c2 WHERE c2.model = c.model)) ^ 2) AS sst
      FROM c GROUP BY model)
SELECT model, CAST(n AS BIGINT) AS n, mse, mae,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM s
""")

OUTBREAK_EPISODES_SQL = _with("""
past AS (
  SELECT a.cd_municipio, a.period, a.qntd_casos AS cases, count(b.qntd_casos) AS years,
         quantile_cont(b.qntd_casos, 0.25) AS q1, quantile_cont(b.qntd_casos, 0.75) AS q3
  FROM panel a LEFT JOIN panel b
    ON b.cd_municipio = a.cd_municipio AND month(b.period) = month(a.period) AND b.period < a.period
  GROUP BY ALL
),
high AS (
  SELECT cd_municipio, period, cases, cases - (q3 + 1.5 * (q3 - q1)) AS excess,
         period - to_months(CAST(row_number() OVER (PARTITION BY cd_municipio ORDER BY period) AS INTEGER)) AS run
  FROM past WHERE years >= 5 AND cases > q3 + 1.5 * (q3 - q1)
)
SELECT cd_municipio, min(period) AS start_period, max(period) AS end_period, CAST(count(*) AS INTEGER) AS n_months,
       CAST(sum(cases) AS BIGINT) AS total_cases, max(cases) AS peak_cases,
       (list(period ORDER BY cases DESC, period))[1] AS peak_period, sum(excess) AS excess_cases
FROM high GROUP BY cd_municipio, run
""")
