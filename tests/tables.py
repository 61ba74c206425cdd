"""Paths and row multisets that several tests use."""

import os
from collections import Counter
from decimal import Decimal


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows):
    """Multiset of rows with comparable values."""
    return Counter(tuple(norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def spark_bag(df):
    return bag(tuple(r) for r in df.collect())
