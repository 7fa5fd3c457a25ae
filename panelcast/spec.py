"""Column vocabulary of the case-report extracts and of the monthly panel."""

from __future__ import annotations

ENTITY = "cd_municipio"
UNIT = "cd_unidade"
DATE_TEXT = "dt_notificacao"
TARGET = "qntd_casos"
PERIOD = "period"

# The nine sub-counts that get a presence flag (the target does not).
SUB_COUNTS = [
    "qntd_hospitalizacao",
    "qntd_resultado_soro",
    "qntd_resultado_ns1",
    "qntd_resultado_pcr",
    "qntd_auctone",
    "qntd_febre",
    "qntd_vomito",
    "qntd_nausea",
    "qntd_sangramento",
]
COUNTS = [TARGET] + SUB_COUNTS

RAIN = "precipitacao_total_mensal"
TEMP = "temp_media_mensal"
WIND = "vento_vlc_media_mensal"
WEATHER = [RAIN, TEMP, WIND]

# Short prefixes used for derived lag / trailing-mean column names.
FEATURE_PREFIX = {
    TARGET: "qntd_casos",
    RAIN: "precipitacao",
    TEMP: "temp_media",
    WIND: "vento_media",
}

# Presence flags: flag name -> source column.  Rain and wind first, then the
# sub-counts, matching the order of the cleaned table.
FLAG_SOURCES = {
    "has_precipitacao": RAIN,
    "has_vento_vlc": WIND,
    **{"has_" + c[len("qntd_"):]: c for c in SUB_COUNTS},
}

EXTRACT_COLUMNS = [
    "line_no",
    "src_file",
    "received_at",
    ENTITY,
    UNIT,
    "nm_municipio",
    DATE_TEXT,
    *COUNTS,
    *WEATHER,
]

# Columns that define an exact copy of an extract line: everything except the
# delivery bookkeeping.
CONTENT_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in ("line_no", "src_file", "received_at")]

CALENDAR_COLUMNS = ["year", "month", "day", "day_of_week", "week_of_year", "day_of_year"]

MODEL_LAGS = (1, 2, 3, 4, 6, 12)
EXPLORE_LAGS = (3, 4)
TRAILING_WINDOWS = (3, 6)
