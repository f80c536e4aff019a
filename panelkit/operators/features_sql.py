"""Reference SQL (DuckDB) for the feature statistics in ``features``."""

from panelkit.operators.dedup_sql import over_keyed
from panelkit.operators.sampling_sql import TRAIN_TEST_SPLIT
from panelkit.schema import DOUBLE_COLUMNS, PANEL_COLUMNS

CATEGORY_ENCODING = over_keyed("""
WITH c AS (SELECT location, count(*) AS n_rows FROM keyed GROUP BY location),
i AS (SELECT location, n_rows, row_number() OVER (ORDER BY n_rows DESC, location) - 1 AS idx,
             count(*) OVER () AS k FROM c)
SELECT location, n_rows, CAST(idx AS DOUBLE) AS location_index,
       CASE WHEN idx < k - 1 THEN CAST(idx AS INTEGER) END AS one_hot_slot
FROM i
""")


def _corr(a: str, b: str) -> str:
    return (
        f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
        f"greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END"
    )


TARGET_CORRELATIONS = over_keyed(
    "SELECT * FROM (VALUES (0)) v(x) CROSS JOIN LATERAL (SELECT 1) WHERE false"
    if False
    else "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {PANEL_COLUMNS.index(c) + 1} AS position, {_corr(c, 'total_deaths')} AS corr FROM keyed"
        for c in DOUBLE_COLUMNS
        if c != "total_deaths"
    )
)

_LONG = " UNION ALL ".join(f"SELECT _id, '{c}' AS name, {i} AS pos, {c} AS v FROM ids" for i, c in enumerate(DOUBLE_COLUMNS))

CORRELATION_MATRIX = over_keyed(f"""
WITH ids AS (SELECT row_number() OVER () AS _id, * FROM keyed),
long AS ({_LONG})
SELECT a.name AS feature_a, b.name AS feature_b,
       CASE WHEN stddev_pop(a.v) > 0 AND stddev_pop(b.v) > 0 THEN
            CASE WHEN a.pos = b.pos THEN 1.0 ELSE
            greatest(-1.0, least(1.0, covar_pop(a.v, b.v) / (stddev_pop(a.v) * stddev_pop(b.v)))) END END AS corr
FROM long a JOIN long b USING (_id)
GROUP BY a.name, b.name, a.pos, b.pos
""")

_CANDIDATES = [c for c in DOUBLE_COLUMNS if c != "total_deaths"] + ["days_since_start", "location_encoded"]

_FRAME = TRAIN_TEST_SPLIT.replace(
    "SELECT location, date, CAST(",
    "SELECT *, CAST(",
    1,
)

SELECT_CORRELATED = over_keyed(
    """
WITH first_loc AS (SELECT location FROM keyed GROUP BY location ORDER BY count(*) DESC, location LIMIT 1),
framed AS (
  SELECT k.*, CAST(k.date - (SELECT min(date) FROM keyed) AS DOUBLE) AS days_since_start,
         CASE WHEN k.location IN (SELECT location FROM first_loc) THEN 1.0 ELSE 0.0 END AS location_encoded,
         CAST(('0x' || substr(md5('42|' || k.location || '|' || strftime(k.date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
             / 4294967296.0 AS u
  FROM keyed k),
train AS (SELECT * FROM framed WHERE u < 0.7),
c AS ({cands})
SELECT feature, position, corr FROM c WHERE corr IS NOT NULL AND abs(corr) > 0.4
""".format(
        cands="\nUNION ALL\n".join(
            f"SELECT '{c}' AS feature, {i + 1} AS position, {_corr(c, 'total_deaths')} AS corr FROM train"
            for i, c in enumerate(_CANDIDATES)
        )
    )
)

REGRESSION_METRICS = over_keyed("""
WITH s AS (
  SELECT new_cases AS y, new_cases_smoothed AS p,
         CASE WHEN CAST(('0x' || substr(md5('42|' || location || '|' || strftime(date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
              / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM keyed)
SELECT split, count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg((p - y) * (p - y)) AS mse,
       avg(abs(p - y)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2
FROM s GROUP BY split
""")
