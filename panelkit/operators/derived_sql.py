"""Reference SQL (DuckDB) for the corrected panel: the merged panel with its derived columns computed anew."""

from panelkit.operators.updates_sql import APPLY_INDICATOR_UPDATES

_WEEK = "OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
_PEOPLE = "max(population) OVER (PARTITION BY location)"

CORRECTED_PANEL = f"""
SELECT * REPLACE (
  avg(new_cases) {_WEEK} AS new_cases_smoothed,
  avg(new_deaths) {_WEEK} AS new_deaths_smoothed,
  avg(new_vaccinations) {_WEEK} AS new_vaccinations_smoothed,
  CASE WHEN {_PEOPLE} > 0 THEN new_cases / {_PEOPLE} * 1000000 ELSE 0.0 END AS new_cases_per_million,
  CASE WHEN {_PEOPLE} > 0 THEN total_vaccinations / {_PEOPLE} * 100 ELSE 0.0 END AS total_vaccinations_per_hundred)
FROM ({APPLY_INDICATOR_UPDATES})
"""
