"""Reference SQL (DuckDB) for the profiling operators in ``profile``."""

from panelkit.schema import DOUBLE_COLUMNS, PANEL_FIELDS, SCATTER_COLUMNS

TABLE_SHAPE = "SELECT count(*) AS n_rows, 33 AS n_columns FROM daily_panel"

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, count({name}) AS non_null FROM daily_panel"
    for i, (name, kind) in enumerate(PANEL_FIELDS)
)

TYPE_CENSUS = """
SELECT data_type, count(*) AS n_columns FROM (VALUES {rows}) t(column_name, data_type) GROUP BY data_type
""".format(rows=", ".join(f"('{n}', '{k}')" for n, k in PANEL_FIELDS))

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count_if({name} IS NULL) AS n_null FROM daily_panel" for name, _ in PANEL_FIELDS
)

DESCRIBE_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM daily_panel"
    for c in DOUBLE_COLUMNS
)

DISTINCT_VALUES = """
SELECT 'continent' AS column_name, continent AS value, count(*) AS n_rows FROM daily_panel GROUP BY continent
UNION ALL
SELECT 'tests_units', tests_units, count(*) FROM daily_panel GROUP BY tests_units
"""

_PRESENT = "{c} IS NOT NULL AND NOT isnan({c})"
_RANGES = ",\n".join(
    f"min({c}) FILTER (WHERE {_PRESENT.format(c=c)}) AS lo_{i}, max({c}) FILTER (WHERE {_PRESENT.format(c=c)}) AS hi_{i}"
    for i, c in enumerate(SCATTER_COLUMNS)
)


def _bin(c: str, i: int) -> str:
    return (
        f"CASE WHEN NOT ({_PRESENT.format(c=c)}) THEN NULL WHEN hi_{i} = lo_{i} THEN 1 "
        f"ELSE least(CAST(floor(({c} - lo_{i}) / (hi_{i} - lo_{i}) * 10) AS INTEGER) + 1, 10) END"
    )


_BINNED = "WITH r AS (SELECT {ranges} FROM daily_panel), b AS (SELECT {bins} FROM daily_panel, r)".format(
    ranges=_RANGES, bins=", ".join(f"{_bin(c, i)} AS b{i}" for i, c in enumerate(SCATTER_COLUMNS))
)

HISTOGRAM = (
    "WITH r AS (SELECT {ranges} FROM daily_panel), b AS (SELECT {bins} FROM daily_panel, r),\n"
    "counts AS ({counts}),\n"
    "bounds AS ({bounds})\n"
    "SELECT c.column_name, c.bin,\n"
    "  CASE WHEN hi = lo THEN lo ELSE lo + (c.bin - 1) * (hi - lo) / 10 END AS lo,\n"
    "  CASE WHEN hi = lo THEN hi ELSE lo + c.bin * (hi - lo) / 10 END AS hi, c.n\n"
    "FROM counts c JOIN bounds USING (column_name)"
).format(
    ranges=_RANGES,
    bins=", ".join(f"{_bin(c, i)} AS b{i}" for i, c in enumerate(SCATTER_COLUMNS)),
    counts="\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, b{i} AS bin, count(*) AS n FROM b WHERE b{i} IS NOT NULL GROUP BY b{i}"
        for i, c in enumerate(SCATTER_COLUMNS)
    ),
    bounds="\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, lo_{i} AS lo, hi_{i} AS hi FROM r" for i, c in enumerate(SCATTER_COLUMNS)),
)

PAIR_DENSITY = (
    _BINNED
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{SCATTER_COLUMNS[i]}' AS col_x, '{SCATTER_COLUMNS[j]}' AS col_y, b{i} AS bin_x, b{j} AS bin_y, count(*) AS n "
        f"FROM b WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL GROUP BY b{i}, b{j}"
        for i in range(len(SCATTER_COLUMNS))
        for j in range(i + 1, len(SCATTER_COLUMNS))
    )
)
