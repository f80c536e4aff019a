"""Reference SQL (DuckDB) for the time-series operators in ``timeseries``."""

from panelkit.operators.dedup_sql import over_keyed
from panelkit.schema import DOUBLE_COLUMNS

_W = "OVER (PARTITION BY location ORDER BY date)"

LAG_FEATURES = over_keyed(
    "SELECT location, date, "
    + ", ".join(f"{c}, lag({c}) {_W} AS {c}_prev_day" for c in DOUBLE_COLUMNS)
    + " FROM keyed"
)

_MA = ("total_cases", "new_cases", "total_deaths", "new_deaths")
MOVING_AVERAGE = over_keyed(
    "SELECT location, date, "
    + ", ".join(_MA)
    + ", "
    + ", ".join(
        f"avg({c}) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS {c}_3day_avg"
        for c in _MA
    )
    + " FROM keyed"
)

DAYS_SINCE_START = over_keyed(
    "SELECT location, date, CAST(date - (SELECT min(date) FROM keyed) AS INTEGER) AS days_since_start FROM keyed"
)

REPORTING_GAPS = over_keyed(f"""
SELECT location, prev_date, date, gap_days FROM (
  SELECT location, lag(date) {_W} AS prev_date, date,
         CAST(date - lag(date) {_W} AS INTEGER) AS gap_days
  FROM keyed) WHERE gap_days > 1
""")

SERIES_COMPLETENESS = over_keyed(f"""
WITH s AS (SELECT location, date, CAST(date - lag(date) {_W} AS INTEGER) AS step FROM keyed)
SELECT location, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
       count(*) / (max(date) - min(date) + 1) AS completeness,
       CAST(max(step) AS INTEGER) AS longest_gap_days
FROM s GROUP BY location
""")

_COUNTS = ("new_cases", "new_deaths", "new_tests", "new_vaccinations")
_TOTALS = (
    "total_cases", "total_deaths", "total_tests", "total_vaccinations",
    "people_vaccinated", "people_fully_vaccinated", "total_boosters",
)

# Every calendar day of a location: counts of unreported days are 0, totals carry on.
CONTINUOUS_DAILY_PANEL = f"""
WITH single AS (
  SELECT * FROM (SELECT DISTINCT * FROM daily_panel) QUALIFY count(*) OVER (PARTITION BY location, date) = 1),
span AS (SELECT location, min(date) AS low, max(date) AS high FROM single GROUP BY location),
grid AS (SELECT location, CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT g.location, g.date, s.location IS NOT NULL AS is_reported,
  {", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in _COUNTS)},
  {", ".join(f"coalesce(last_value(CASE WHEN isnan({c}) THEN NULL ELSE {c} END IGNORE NULLS) OVER w, 0.0) AS {c}" for c in _TOTALS)}
FROM grid g LEFT JOIN single s ON g.location = s.location AND g.date = s.date
WINDOW w AS (PARTITION BY g.location ORDER BY g.date)
"""

SUSPECT_DAILY_COUNTS = """
WITH single AS (
  SELECT * FROM (SELECT DISTINCT * FROM daily_panel) QUALIFY count(*) OVER (PARTITION BY location, date) = 1),
long AS (SELECT location, date, 'new_cases' AS measure, new_cases AS value FROM single
         UNION ALL SELECT location, date, 'new_deaths', new_deaths FROM single),
near AS (SELECT *, list(value) OVER (PARTITION BY location, measure ORDER BY date
                                     ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING EXCLUDE CURRENT ROW) AS around
         FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
typed AS (SELECT *, list_median(around) AS typical FROM near WHERE len(around) >= 7),
judged AS (SELECT *, greatest(list_median(list_transform(around, lambda x: abs(x - typical))), 1.0) AS spread FROM typed)
SELECT location, date, measure, value, typical, spread FROM judged WHERE abs(value - typical) > 10 * spread
"""

REPRODUCTION_RATE_ESTIMATE = over_keyed("""
WITH summed AS (
  SELECT location, date, coalesce(sum(new_cases) OVER (w RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 0.0) AS cases_7d,
         coalesce(sum(new_cases) OVER (w RANGE BETWEEN INTERVAL 10 DAY PRECEDING AND INTERVAL 4 DAY PRECEDING), 0.0) AS earlier_cases_7d,
         date - min(date) OVER (PARTITION BY location) AS age, nullif(reproduction_rate, 0) AS delivered_rate
  FROM keyed WINDOW w AS (PARTITION BY location ORDER BY date)),
rated AS (SELECT *, CASE WHEN age >= 10 AND cases_7d >= 0 AND earlier_cases_7d > 0 THEN cases_7d / earlier_cases_7d END AS estimated_rate
          FROM summed)
SELECT location, date, cases_7d, earlier_cases_7d, estimated_rate, delivered_rate,
       coalesce(delivered_rate, estimated_rate) AS reproduction_rate FROM rated
""")
