"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They compile to JVM expressions, so they stay inside whole-stage codegen.
"""

from panelcast.functions.parsing import (
    MISSING_TOKENS,
    is_missing_token,
    notification_date,
    token_to_null,
    weather_number,
)
