"""Reference SQL (DuckDB dialect) stating what the cleaning jobs return.

Each constant is a complete query over the input tables registered as views
under their names (``case_reports``).  Tests run them in DuckDB and compare with
the Spark jobs.  Shared fragments are composed once at import time.
"""

# Weather text -> double when, trimmed, it is a plain signed decimal.
_RAIN = r"CASE WHEN regexp_full_match(trim(precipitacao_total_mensal), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(precipitacao_total_mensal) AS DOUBLE) END"
_TEMP_RAW = r"CASE WHEN regexp_full_match(trim(temp_media_mensal), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(temp_media_mensal) AS DOUBLE) END"
_TEMP = f"CASE WHEN ({_TEMP_RAW}) <> 0 THEN ({_TEMP_RAW}) END"
_WIND = r"CASE WHEN regexp_full_match(trim(vento_vlc_media_mensal), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(vento_vlc_media_mensal) AS DOUBLE) END"

# Notification date text -> DATE (yyyy-M-d naming a real day), else NULL.
_DATE = r"CASE WHEN regexp_full_match(dt_notificacao, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(dt_notificacao, '%Y-%m-%d') AS DATE) END"

_TOKENS = (
    "'', 'NULL', 'null', 'NA', 'N/A', 'n/a', '<NA>', 'None', 'NaN', 'nan', '-NaN', '-nan', "
    "'#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)

_CONTENT = (
    "cd_municipio, cd_unidade, nm_municipio, dt_notificacao, qntd_casos, qntd_hospitalizacao, "
    "qntd_resultado_soro, qntd_resultado_ns1, qntd_resultado_pcr, qntd_auctone, qntd_febre, qntd_vomito, "
    "qntd_nausea, qntd_sangramento, precipitacao_total_mensal, temp_media_mensal, vento_vlc_media_mensal"
)


def _fill(col: str, part: str, order: str, both: bool) -> str:
    """SQL expression filling ``col`` by row position ``pos`` (linear between the
    nearest non-NULL neighbours; trailing gaps take the last value; leading gaps
    the first value when ``both``)."""
    prev = f"OVER (PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    nxt = f"OVER (PARTITION BY {part} ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    p0 = f"last_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {prev}"
    v0 = f"last_value({col} IGNORE NULLS) {prev}"
    p1 = f"first_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {nxt}"
    v1 = f"first_value({col} IGNORE NULLS) {nxt}"
    lead = f" WHEN ({v1}) IS NOT NULL THEN ({v1})" if both else ""
    return (
        f"CASE WHEN {col} IS NOT NULL THEN {col} "
        f"WHEN ({v0}) IS NOT NULL AND ({v1}) IS NOT NULL THEN ({v0}) + (({v1}) - ({v0})) * CAST(pos - ({p0}) AS DOUBLE) / CAST(({p1}) - ({p0}) AS DOUBLE) "
        f"WHEN ({v0}) IS NOT NULL THEN ({v0}){lead} END"
    )


def _ffill(col: str, part: str, order: str) -> str:
    return f"last_value({col} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _bfill(col: str, part: str, order: str) -> str:
    return f"first_value({col} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"


_KEPT_VALID = f"""
kept AS (
  SELECT * FROM case_reports
  WHERE line_no IN (SELECT min(line_no) FROM case_reports GROUP BY {_CONTENT})
),
valid AS (
  SELECT line_no, cd_municipio, {_DATE} AS d,
         {_RAIN} AS precipitacao_total_mensal, {_TEMP} AS temp_media_mensal, {_WIND} AS vento_vlc_media_mensal
  FROM kept WHERE cd_municipio IS NOT NULL AND ({_DATE}) IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cd_municipio ORDER BY d, line_no) AS pos FROM valid
)"""

NULL_TOKENS_SQL = f"""
SELECT line_no,
       CASE WHEN precipitacao_total_mensal IN ({_TOKENS}) THEN NULL ELSE precipitacao_total_mensal END AS precipitacao_total_mensal,
       CASE WHEN temp_media_mensal IN ({_TOKENS}) THEN NULL ELSE temp_media_mensal END AS temp_media_mensal,
       CASE WHEN vento_vlc_media_mensal IN ({_TOKENS}) THEN NULL ELSE vento_vlc_media_mensal END AS vento_vlc_media_mensal
FROM case_reports
"""

ZERO_TO_NULL_SQL = f"""
SELECT line_no, {_TEMP} AS temp_media_mensal, coalesce(({_TEMP_RAW}) = 0, false) AS converted
FROM case_reports
"""

DROP_DUPLICATES_SQL = f"""
SELECT min(line_no) AS line_no, arg_min(src_file, line_no) AS src_file, CAST(count(*) AS BIGINT) AS copies
FROM case_reports GROUP BY {_CONTENT}
"""

PARSE_DATES_SQL = f"""
SELECT line_no, {_DATE} AS dt_notificacao FROM case_reports WHERE ({_DATE}) IS NOT NULL
"""

INTERPOLATE_FILE_ORDER_SQL = f"""
WITH t AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) AS pos, 1 AS g,
         {_RAIN} AS precipitacao_total_mensal, {_TEMP} AS temp_media_mensal, {_WIND} AS vento_vlc_media_mensal
  FROM case_reports
)
SELECT line_no,
       {_fill('precipitacao_total_mensal', 'g', 'pos', False)} AS precipitacao_total_mensal,
       {_fill('temp_media_mensal', 'g', 'pos', False)} AS temp_media_mensal,
       {_fill('vento_vlc_media_mensal', 'g', 'pos', False)} AS vento_vlc_media_mensal
FROM t
"""

INTERPOLATE_BY_ENTITY_SQL = f"""
WITH {_KEPT_VALID}
SELECT line_no,
       {_fill('precipitacao_total_mensal', 'cd_municipio', 'pos', False)} AS precipitacao_total_mensal,
       {_fill('temp_media_mensal', 'cd_municipio', 'pos', False)} AS temp_media_mensal,
       {_fill('vento_vlc_media_mensal', 'cd_municipio', 'pos', False)} AS vento_vlc_media_mensal
FROM numbered
"""

FORWARD_FILL_SQL = f"""
WITH {_KEPT_VALID}
SELECT line_no,
       {_ffill('precipitacao_total_mensal', 'cd_municipio', 'pos')} AS precipitacao_total_mensal,
       {_ffill('temp_media_mensal', 'cd_municipio', 'pos')} AS temp_media_mensal,
       {_ffill('vento_vlc_media_mensal', 'cd_municipio', 'pos')} AS vento_vlc_media_mensal
FROM numbered
"""

BACKWARD_FILL_SQL = f"""
WITH {_KEPT_VALID}
SELECT line_no,
       {_bfill('precipitacao_total_mensal', 'cd_municipio', 'pos')} AS precipitacao_total_mensal,
       {_bfill('temp_media_mensal', 'cd_municipio', 'pos')} AS temp_media_mensal,
       {_bfill('vento_vlc_media_mensal', 'cd_municipio', 'pos')} AS vento_vlc_media_mensal
FROM numbered
"""

CALENDAR_FEATURES_SQL = f"""
WITH t AS (SELECT line_no, {_DATE} AS d FROM case_reports)
SELECT line_no, d AS dt_notificacao,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM t WHERE d IS NOT NULL
"""

_FLAG = "CAST(CASE WHEN {x} > 0 THEN 1 ELSE 0 END AS INTEGER) AS {name}"

PRESENCE_FLAGS_SQL = f"""
SELECT line_no,
  {_FLAG.format(x='(' + _RAIN + ')', name='has_precipitacao')},
  {_FLAG.format(x='(' + _WIND + ')', name='has_vento_vlc')},
  {_FLAG.format(x='qntd_hospitalizacao', name='has_hospitalizacao')},
  {_FLAG.format(x='qntd_resultado_soro', name='has_resultado_soro')},
  {_FLAG.format(x='qntd_resultado_ns1', name='has_resultado_ns1')},
  {_FLAG.format(x='qntd_resultado_pcr', name='has_resultado_pcr')},
  {_FLAG.format(x='qntd_auctone', name='has_auctone')},
  {_FLAG.format(x='qntd_febre', name='has_febre')},
  {_FLAG.format(x='qntd_vomito', name='has_vomito')},
  {_FLAG.format(x='qntd_nausea', name='has_nausea')},
  {_FLAG.format(x='qntd_sangramento', name='has_sangramento')}
FROM case_reports
"""

PREVIEW_REPORTS_SQL = "SELECT * FROM case_reports ORDER BY line_no LIMIT 5"

QUARANTINE_ROWS_SQL = f"""
SELECT line_no, src_file, cd_municipio, dt_notificacao,
       CASE WHEN cd_municipio IS NULL THEN 'missing_municipio' ELSE 'bad_date' END AS reason
FROM case_reports WHERE cd_municipio IS NULL OR ({_DATE}) IS NULL
"""

_PROFILE_COLS = [
    ("line_no", "bigint"), ("src_file", "string"), ("received_at", "timestamp"), ("cd_municipio", "bigint"),
    ("cd_unidade", "bigint"), ("nm_municipio", "string"), ("dt_notificacao", "string"), ("qntd_casos", "bigint"),
    ("qntd_hospitalizacao", "bigint"), ("qntd_resultado_soro", "bigint"), ("qntd_resultado_ns1", "bigint"),
    ("qntd_resultado_pcr", "bigint"), ("qntd_auctone", "bigint"), ("qntd_febre", "bigint"), ("qntd_vomito", "bigint"),
    ("qntd_nausea", "bigint"), ("qntd_sangramento", "bigint"), ("precipitacao_total_mensal", "double"),
    ("temp_media_mensal", "double"), ("vento_vlc_media_mensal", "double"),
]
_PARSED = {"precipitacao_total_mensal": _RAIN, "temp_media_mensal": _TEMP_RAW, "vento_vlc_media_mensal": _WIND}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count({_PARSED.get(c, c)}) AS BIGINT) AS non_null, "
    f"CAST(count(*) - count({_PARSED.get(c, c)}) AS BIGINT) AS nulls FROM case_reports"
    for c, t in _PROFILE_COLS
)

_PANEL_FLAGS = ",\n  ".join(
    _FLAG.format(x=src, name=name)
    for name, src in [
        ("has_precipitacao", "precipitacao_total_mensal"), ("has_vento_vlc", "vento_vlc_media_mensal"),
        ("has_hospitalizacao", "qntd_hospitalizacao"), ("has_resultado_soro", "qntd_resultado_soro"),
        ("has_resultado_ns1", "qntd_resultado_ns1"), ("has_resultado_pcr", "qntd_resultado_pcr"),
        ("has_auctone", "qntd_auctone"), ("has_febre", "qntd_febre"), ("has_vomito", "qntd_vomito"),
        ("has_nausea", "qntd_nausea"), ("has_sangramento", "qntd_sangramento"),
    ]
)

# The monthly panel as a CTE chain ending in ``panel``; reused by panel-based queries.
PANEL_CTES = f"""
valid AS (
  SELECT *, {_DATE} AS d FROM case_reports
  WHERE cd_municipio IS NOT NULL AND ({_DATE}) IS NOT NULL
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cd_municipio, cd_unidade, date_trunc('month', d)
                                 ORDER BY received_at DESC, line_no DESC) AS rn
    FROM valid) WHERE rn = 1
),
agg AS (
  SELECT cd_municipio, CAST(date_trunc('month', d) AS DATE) AS period,
    CAST(sum(qntd_casos) AS BIGINT) AS qntd_casos,
    CAST(sum(qntd_hospitalizacao) AS BIGINT) AS qntd_hospitalizacao,
    CAST(sum(qntd_resultado_soro) AS BIGINT) AS qntd_resultado_soro,
    CAST(sum(qntd_resultado_ns1) AS BIGINT) AS qntd_resultado_ns1,
    CAST(sum(qntd_resultado_pcr) AS BIGINT) AS qntd_resultado_pcr,
    CAST(sum(qntd_auctone) AS BIGINT) AS qntd_auctone,
    CAST(sum(qntd_febre) AS BIGINT) AS qntd_febre,
    CAST(sum(qntd_vomito) AS BIGINT) AS qntd_vomito,
    CAST(sum(qntd_nausea) AS BIGINT) AS qntd_nausea,
    CAST(sum(qntd_sangramento) AS BIGINT) AS qntd_sangramento,
    avg({_RAIN}) AS precipitacao_total_mensal,
    avg({_TEMP}) AS temp_media_mensal,
    avg({_WIND}) AS vento_vlc_media_mensal
  FROM cur GROUP BY 1, 2
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cd_municipio ORDER BY period) AS pos FROM agg
),
filled AS (
  SELECT cd_municipio, period, qntd_casos, qntd_hospitalizacao, qntd_resultado_soro, qntd_resultado_ns1,
    qntd_resultado_pcr, qntd_auctone, qntd_febre, qntd_vomito, qntd_nausea, qntd_sangramento,
    {_fill('precipitacao_total_mensal', 'cd_municipio', 'pos', True)} AS precipitacao_total_mensal,
    {_fill('temp_media_mensal', 'cd_municipio', 'pos', True)} AS temp_media_mensal,
    {_fill('vento_vlc_media_mensal', 'cd_municipio', 'pos', True)} AS vento_vlc_media_mensal
  FROM numbered
),
panel AS (
  SELECT *, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
  {_PANEL_FLAGS}
  FROM filled
)"""

MONTHLY_PANEL_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"

_CLEAN_FILLED = f"""
t AS (
  SELECT *, row_number() OVER (ORDER BY line_no) AS pos, 1 AS g,
         {_RAIN} AS rain, {_TEMP} AS temp, {_WIND} AS wind
  FROM case_reports
),
filled AS (
  SELECT line_no, src_file, received_at, cd_municipio, cd_unidade, nm_municipio, dt_notificacao, qntd_casos,
    qntd_hospitalizacao, qntd_resultado_soro, qntd_resultado_ns1, qntd_resultado_pcr, qntd_auctone, qntd_febre,
    qntd_vomito, qntd_nausea, qntd_sangramento,
    {_fill('rain', 'g', 'pos', True)} AS precipitacao_total_mensal,
    {_fill('temp', 'g', 'pos', True)} AS temp_media_mensal,
    {_fill('wind', 'g', 'pos', True)} AS vento_vlc_media_mensal
  FROM t
),
kept AS (
  SELECT * FROM filled WHERE line_no IN (SELECT min(line_no) FROM filled GROUP BY {_CONTENT})
),
dated AS (
  SELECT * REPLACE ({_DATE} AS dt_notificacao) FROM kept WHERE ({_DATE}) IS NOT NULL
)"""

CLEAN_REPORTS_SQL = f"""
WITH {_CLEAN_FILLED}
SELECT *,
  CAST(year(dt_notificacao) AS INTEGER) AS year, CAST(month(dt_notificacao) AS INTEGER) AS month,
  CAST(day(dt_notificacao) AS INTEGER) AS day, CAST(isodow(dt_notificacao) - 1 AS INTEGER) AS day_of_week,
  CAST(weekofyear(dt_notificacao) AS INTEGER) AS week_of_year, CAST(dayofyear(dt_notificacao) AS INTEGER) AS day_of_year,
  {_PANEL_FLAGS}
FROM dated
"""

# Fragments other reference queries build on.
VALID_DATE = _DATE
WEATHER_RAIN, WEATHER_TEMP_RAW, WEATHER_WIND = _RAIN, _TEMP_RAW, _WIND
