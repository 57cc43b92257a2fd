"""Helpers for comparing job results with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "reviews",
    "products",
    "complaint_requests",
    "taste_factors",
    "saved_profiles",
    "product_pages",
    "raw_feed",
]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def normalize(value, places: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    return value


def bag(rows, places: int = 6):
    return sorted((repr(tuple(normalize(v, places) for v in r)) for r in rows))
