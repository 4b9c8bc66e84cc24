import math


def norm(v, places=6):
    """Order-insensitive, rounding-tolerant form of a value for comparison."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), places)
    return v


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)
