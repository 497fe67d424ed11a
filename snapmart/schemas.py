"""Schemas of the tables the jobs read and write.

Decimal columns use DECIMAL(38,18): 20 integer and 18 fractional digits, the
widest fixed-point type Spark offers for the unbounded NUMERIC of the history.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DECIMAL(38,18)": DecimalType(38, 18),
}


def _schema(ddl: str) -> StructType:
    """A StructType from 'name TYPE, ...' text, built without a running session."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


KEY_COLUMNS = ["coin_id", "snapshot_at"]

RAW_COLUMNS = [
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "market_cap_rank",
    "snapshot_at",
    "source_file",
    "loaded_at",
]

RAW_DDL = (
    "coin_id STRING, symbol STRING, name STRING, "
    "current_price DECIMAL(38,18), market_cap DECIMAL(38,18), total_volume DECIMAL(38,18), "
    "price_change_percentage_24h DECIMAL(38,18), market_cap_rank INT, "
    "snapshot_at TIMESTAMP, source_file STRING, loaded_at TIMESTAMP"
)
RAW_SCHEMA = _schema(RAW_DDL)

LAKE_FILES_DDL = (
    "file_path STRING, ingestion_date DATE, ingestion_hour STRING, "
    "modified_at TIMESTAMP, size_bytes BIGINT, content STRING"
)
LAKE_FILES_SCHEMA = _schema(LAKE_FILES_DDL)

API_PAGES_DDL = (
    "fetch_id BIGINT, run_at TIMESTAMP, requested_at TIMESTAMP, vs_currency STRING, "
    "page INT, per_page INT, attempt INT, status_code INT, elapsed_ms INT, body STRING"
)
API_PAGES_SCHEMA = _schema(API_PAGES_DDL)

MART_COLUMNS = [
    "coin_id",
    "symbol",
    "name",
    "snapshot_date",
    "avg_price",
    "max_price",
    "min_price",
    "total_volume",
    "max_market_cap",
    "avg_price_change_percentage_24h",
]
MART_GRAIN = ["coin_id", "symbol", "name", "snapshot_date"]

# Lake layout: <root>/raw/<source>/<dataset>/ingestion_date=YYYY-MM-DD/ingestion_hour=HH/<file>.json
LAKE_SOURCE = "marketfeed"
LAKE_DATASET = "market_snapshot"
