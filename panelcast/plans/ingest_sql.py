"""Reference SQL (DuckDB dialect) for the batch and streaming ingest jobs."""

from panelcast.plans.cleaning_sql import PANEL_CTES, VALID_DATE, WEATHER_RAIN, WEATHER_TEMP_RAW, WEATHER_WIND

_TYPED_VALID = f"""
SELECT line_no, src_file, received_at, cd_municipio, cd_unidade, nm_municipio, {VALID_DATE} AS dt_notificacao,
  qntd_casos, qntd_hospitalizacao, qntd_resultado_soro, qntd_resultado_ns1, qntd_resultado_pcr, qntd_auctone,
  qntd_febre, qntd_vomito, qntd_nausea, qntd_sangramento,
  {WEATHER_RAIN} AS precipitacao_total_mensal, {WEATHER_TEMP_RAW} AS temp_media_mensal, {WEATHER_WIND} AS vento_vlc_media_mensal
FROM case_reports WHERE cd_municipio IS NOT NULL AND ({VALID_DATE}) IS NOT NULL"""

INGEST_EXTRACTS_SQL = _TYPED_VALID
STREAM_INGEST_REPORTS_SQL = _TYPED_VALID

_CURRENT = f"""
WITH v AS ({_TYPED_VALID}),
r AS (SELECT *, CAST(date_trunc('month', dt_notificacao) AS DATE) AS period,
             row_number() OVER (PARTITION BY cd_municipio, cd_unidade, date_trunc('month', dt_notificacao)
                                ORDER BY received_at DESC, line_no DESC) AS rk FROM v)
SELECT cd_municipio, cd_unidade, period, line_no, src_file, received_at, dt_notificacao, qntd_casos,
  qntd_hospitalizacao, qntd_resultado_soro, qntd_resultado_ns1, qntd_resultado_pcr, qntd_auctone, qntd_febre,
  qntd_vomito, qntd_nausea, qntd_sangramento, precipitacao_total_mensal, temp_media_mensal, vento_vlc_media_mensal
FROM r WHERE rk = 1"""

UPSERT_CURRENT_REPORTS_SQL = _CURRENT
STREAM_UPSERT_CURRENT_SQL = _CURRENT

STREAM_PERIOD_TOTALS_SQL = (
    f"WITH {PANEL_CTES}\nSELECT period, CAST(coalesce(sum(qntd_casos), 0) AS BIGINT) AS cases FROM panel GROUP BY period"
)

STREAM_FILE_COUNTS_SQL = f"""
SELECT src_file, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE cd_municipio IS NULL OR ({VALID_DATE}) IS NULL) AS BIGINT) AS n_invalid
FROM case_reports GROUP BY src_file
"""

INCREMENTAL_PANEL_REFRESH_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"
