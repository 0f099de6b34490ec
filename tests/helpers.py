"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v  # exact; equal values of different scale compare and hash alike
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def assert_same_rows(spark_rows, duck_rows):
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows; only Spark: {list(sa - sb)[:3]}; only SQL: {list(sb - sa)[:3]}"
        )
