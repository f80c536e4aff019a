"""Reference SQL (DuckDB) for the duplicate and key operators in ``dedup``."""

from panelkit.plans.reports_sql import CLEAN_PANEL

PANEL_EXACT_DEDUP = "SELECT DISTINCT * FROM daily_panel"

PANEL_KEY_CONFLICTS = """
WITH v AS (SELECT location, date, count(*) AS n_versions FROM (SELECT DISTINCT * FROM daily_panel)
           GROUP BY location, date),
r AS (SELECT location, date, count(*) AS n_rows FROM daily_panel GROUP BY location, date)
SELECT location, date, n_versions, n_rows FROM v JOIN r USING (location, date) WHERE n_versions > 1
"""

# The keyed panel as a CTE list: clean, distinct rows, keys with one version.
KEYED_CTES = f"""
clean AS ({CLEAN_PANEL}),
distinct_rows AS (SELECT DISTINCT * FROM clean),
counted AS (SELECT *, count(*) OVER (PARTITION BY location, date) AS _versions FROM distinct_rows),
keyed AS (SELECT * EXCLUDE (_versions) FROM counted WHERE _versions = 1)
"""


def over_keyed(body: str) -> str:
    """Prefix a query that reads ``keyed`` with the keyed-panel CTEs."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {KEYED_CTES},\n{body[5:]}"
    return f"WITH {KEYED_CTES}\n{body}"


KEYED_PANEL = over_keyed("SELECT * FROM keyed")

PREVIEW_ROWS = """
WITH clean AS ({clean})
SELECT * FROM clean
ORDER BY location, date, iso_code, continent, total_cases, new_cases, new_cases_smoothed, total_deaths,
  new_deaths, new_deaths_smoothed, new_cases_per_million, reproduction_rate, icu_patients, hosp_patients,
  new_tests, total_tests, positive_rate, tests_units, total_vaccinations, people_vaccinated,
  people_fully_vaccinated, total_boosters, new_vaccinations, new_vaccinations_smoothed,
  total_vaccinations_per_hundred, stringency_index, population, female_smokers, male_smokers,
  diabetes_prevalence, cardiovasc_death_rate, excess_mortality_cumulative_per_million, excess_mortality
LIMIT 20
""".replace("{clean}", CLEAN_PANEL)
