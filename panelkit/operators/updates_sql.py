"""Reference SQL (DuckDB) for the correction-feed operators in ``updates``."""

from panelkit.operators.dedup_sql import over_keyed
from panelkit.schema import DOUBLE_COLUMNS, FEED_INDICATORS, PANEL_COLUMNS

_KNOWN = ", ".join(f"'{c}'" for c in DOUBLE_COLUMNS)

LATEST_INDICATOR_VALUES = f"""
WITH m AS (
  SELECT DISTINCT update_id, place_id, date, lower(trim(indicator)) AS indicator, value, received_at
  FROM indicator_updates WHERE lower(trim(indicator)) IN ({_KNOWN})),
r AS (SELECT *, row_number() OVER (PARTITION BY place_id, date, indicator ORDER BY received_at DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY place_id, date, indicator) AS n_messages FROM m)
SELECT place_id, date, indicator, value, received_at, update_id, n_messages FROM r WHERE rn = 1
"""

ORPHAN_UPDATES = """
SELECT DISTINCT update_id, place_id, date, indicator, received_at FROM indicator_updates
WHERE place_id NOT IN (SELECT place_id FROM places WHERE place_id IS NOT NULL)
"""

UPDATE_LATENESS_REPORT = """
WITH m AS (
  SELECT DISTINCT update_id, source, lower(trim(indicator)) AS indicator,
         CAST(CAST(timezone('UTC', received_at) AS DATE) - date AS INTEGER) AS lateness_days
  FROM indicator_updates)
SELECT source, indicator, count(*) AS n_messages, count_if(lateness_days > 30) AS n_late,
       CAST(max(lateness_days) AS INTEGER) AS max_lateness_days, avg(lateness_days) AS mean_lateness_days
FROM m GROUP BY source, indicator
"""

PANEL_FROM_UPDATES = f"""
WITH latest AS ({LATEST_INDICATOR_VALUES})
SELECT l.place_id, p.location, l.date,
  {", ".join(f"max(CASE WHEN l.indicator = '{c}' THEN l.value END) AS {c}" for c in FEED_INDICATORS)}
FROM latest l JOIN places p USING (place_id)
GROUP BY l.place_id, p.location, l.date
"""


FEED_COVERAGE = over_keyed("""
WITH t AS (SELECT DISTINCT u.source, p.location, u.date
           FROM indicator_updates u JOIN places p USING (place_id)
           WHERE (p.location, u.date) IN (SELECT (location, date) FROM keyed)),
c AS (SELECT source, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             count(*) AS n_corrected_days FROM t GROUP BY ALL),
m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             count(*) AS n_panel_days FROM keyed GROUP BY ALL)
SELECT c.source, c.year, c.month, m.n_panel_days, c.n_corrected_days,
       c.n_corrected_days / m.n_panel_days AS coverage
FROM c JOIN m USING (year, month)
""")


def _merge_column(c: str) -> str:
    if c in ("location", "date"):
        return f"coalesce(k.{c}, w.{c}) AS {c}"
    if c == "iso_code":
        return "CASE WHEN k.location IS NOT NULL THEN k.iso_code ELSE w.p_iso END AS iso_code"
    if c == "continent":
        return "CASE WHEN k.location IS NOT NULL THEN k.continent ELSE coalesce(w.p_cont, 'OWID') END AS continent"
    if c == "tests_units":
        return "CASE WHEN k.location IS NOT NULL THEN k.tests_units ELSE 'no_info' END AS tests_units"
    new = f"CASE WHEN w.new_{c} IS NULL OR isnan(w.new_{c}) THEN 0.0 ELSE w.new_{c} END"
    keep = f"CASE WHEN k.location IS NOT NULL THEN k.{c} ELSE 0.0 END"
    return f"CASE WHEN w.has_{c} THEN {new} ELSE {keep} END AS {c}"


# The keyed panel after merging the latest feed values: updated keys take the
# new values (a retraction gives 0.0), missing keys are inserted from the
# place record, quarantined keys and unknown places are left alone.
APPLY_INDICATOR_UPDATES = over_keyed(
    """
WITH latest AS ({latest}),
quarantined AS (SELECT DISTINCT location, date FROM counted WHERE _versions > 1),
named AS (SELECT l.*, p.location, p.iso_code AS p_iso, p.continent AS p_cont
          FROM latest l JOIN places p USING (place_id)),
wide AS (
  SELECT location, date, any_value(p_iso) AS p_iso, any_value(p_cont) AS p_cont, {pivots}
  FROM named
  WHERE (location, date) NOT IN (SELECT (location, date) FROM quarantined)
  GROUP BY location, date)
SELECT {columns}
FROM keyed k FULL OUTER JOIN wide w ON k.location = w.location AND k.date = w.date
""".format(
        latest=LATEST_INDICATOR_VALUES,
        pivots=", ".join(
            f"bool_or(indicator = '{c}') AS has_{c}, max(CASE WHEN indicator = '{c}' THEN value END) AS new_{c}"
            for c in DOUBLE_COLUMNS
        ),
        columns=", ".join(_merge_column(c) for c in PANEL_COLUMNS),
    )
)

# Per day and normalised indicator (unknown names kept): distinct messages,
# distinct places, and the sum of values over distinct messages.
STREAMING_DAILY_UPDATE_COUNTS = """
WITH m AS (SELECT DISTINCT update_id, place_id, date, lower(trim(indicator)) AS indicator, value
           FROM indicator_updates)
SELECT date, indicator, count(*) AS n_messages, count(DISTINCT place_id) AS n_places, sum(value) AS sum_value
FROM m GROUP BY date, indicator
"""

# Versions of each value: one message per moment, runs of equal values merged,
# each in force until the next begins.
INDICATOR_VALUE_HISTORY = f"""
WITH m AS (
  SELECT place_id, date, lower(trim(indicator)) AS indicator, received_at, update_id, any_value(value) AS value
  FROM indicator_updates WHERE lower(trim(indicator)) IN ({_KNOWN}) GROUP BY ALL),
one AS (SELECT * FROM m QUALIFY row_number() OVER (
          PARTITION BY place_id, date, indicator, received_at ORDER BY update_id DESC) = 1),
steps AS (SELECT *, lag(value) OVER w AS before, row_number() OVER w AS place
          FROM one WINDOW w AS (PARTITION BY place_id, date, indicator ORDER BY received_at)),
starts AS (SELECT * FROM steps WHERE place = 1 OR value IS DISTINCT FROM before)
SELECT place_id, date, indicator, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, value, lead(received_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY place_id, date, indicator ORDER BY received_at)
"""

CORRECTION_IMPACT = over_keyed(f"""
WITH corrected AS ({APPLY_INDICATOR_UPDATES})
SELECT c.iso_code, CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
       count(*) FILTER (c.new_cases <> k.new_cases OR c.new_deaths <> k.new_deaths) AS n_changed_days,
       count(*) FILTER (k.location IS NULL) AS n_added_days,
       coalesce(sum(k.new_cases), 0.0) AS published_cases, sum(c.new_cases) AS corrected_cases,
       coalesce(sum(k.new_deaths), 0.0) AS published_deaths, sum(c.new_deaths) AS corrected_deaths
FROM corrected c LEFT JOIN keyed k ON k.location = c.location AND k.date = c.date
GROUP BY ALL
""")
