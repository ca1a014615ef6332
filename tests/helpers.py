import math


def norm_value(v, digits=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(norm_value(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm_value(v) for v in r) for r in res.fetchall()), key=repr)
