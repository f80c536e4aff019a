"""Reference SQL for the reports, as plain DuckDB SQL over the stored tables.

Each constant states what the matching report in ``panelkit.plans.reports``
computes; the test suite runs both and compares. The tables are registered as
views under their own names (daily_panel, indicator_updates, places, countries).
"""

# The clean panel: no continent -> 'OWID', no tests_units -> 'no_info',
# NULL or NaN measures -> 0.0 (DuckDB's isnan is false for NULL).
CLEAN_PANEL = """
SELECT iso_code, coalesce(continent, 'OWID') AS continent, location, date,
{measures_head},
coalesce(tests_units, 'no_info') AS tests_units,
{measures_tail}
FROM daily_panel
"""

_HEAD = [
    "total_cases", "new_cases", "new_cases_smoothed", "total_deaths", "new_deaths",
    "new_deaths_smoothed", "new_cases_per_million", "reproduction_rate", "icu_patients",
    "hosp_patients", "new_tests", "total_tests", "positive_rate",
]
_TAIL = [
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters",
    "new_vaccinations", "new_vaccinations_smoothed", "total_vaccinations_per_hundred",
    "stringency_index", "population", "female_smokers", "male_smokers", "diabetes_prevalence",
    "cardiovasc_death_rate", "excess_mortality_cumulative_per_million", "excess_mortality",
]


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


CLEAN_PANEL = CLEAN_PANEL.format(
    measures_head=",\n".join(_fill(c) for c in _HEAD),
    measures_tail=",\n".join(_fill(c) for c in _TAIL),
)


def over_clean(body: str) -> str:
    """Wrap a query that reads ``clean`` so it runs on the stored raw panel."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH clean AS ({CLEAN_PANEL}),\n{body[5:]}"
    return f"WITH clean AS ({CLEAN_PANEL})\n{body}"


TESTING_VACCINATION_STATUS = over_clean("""
SELECT continent, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       sum(total_tests) AS total_tests, sum(total_cases) AS total_cases,
       sum(total_vaccinations) AS total_vaccinations,
       avg(positive_rate) AS avg_positive_rate,
       avg(total_vaccinations_per_hundred) AS avg_vaccinations_per_hundred,
       CASE WHEN avg(positive_rate) < 0.05 THEN 'Low Positivity'
            WHEN avg(positive_rate) < 0.1 THEN 'Medium Positivity'
            ELSE 'High Positivity' END AS test_positivity_status,
       CASE WHEN avg(total_vaccinations_per_hundred) < 10 THEN 'Low Vaccination'
            WHEN avg(total_vaccinations_per_hundred) < 30 THEN 'Medium Vaccination'
            ELSE 'High Vaccination' END AS vaccination_status
FROM clean
GROUP BY continent, year(date), month(date)
""")

_BUSIEST = """
(SELECT location FROM daily_panel GROUP BY location
 ORDER BY count(*) DESC, location ASC LIMIT {n})
"""

ENTITY_TESTING_VACCINATION = over_clean(f"""
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       sum(total_tests) AS total_tests, sum(total_cases) AS total_cases,
       sum(total_vaccinations) AS total_vaccinations,
       avg(positive_rate) AS avg_positive_rate,
       avg(total_vaccinations_per_hundred) AS avg_vaccinations_per_hundred,
       CASE WHEN avg(positive_rate) < 0.05 THEN 'Low Positivity'
            WHEN avg(positive_rate) < 0.1 THEN 'Medium Positivity'
            ELSE 'High Positivity' END AS test_positivity_status,
       CASE WHEN avg(total_vaccinations_per_hundred) < 10 THEN 'Low Vaccination'
            WHEN avg(total_vaccinations_per_hundred) < 30 THEN 'Medium Vaccination'
            ELSE 'High Vaccination' END AS vaccination_status
FROM clean
WHERE location IN {_BUSIEST.format(n=1)}
GROUP BY year(date), month(date)
""")

YEARLY_PEAK = """
WITH g AS (
  SELECT location, CAST(year(date) AS INT) AS year,
         max(new_cases_per_million) AS max_new_cases_per_million,
         sum(population) / 1000.0 AS total_population_in_millions
  FROM daily_panel GROUP BY location, year(date)
), r AS (
  SELECT *, max_new_cases_per_million / nullif(total_population_in_millions, 0) * 100
             AS max_new_cases_percentage,
         CAST(rank() OVER (PARTITION BY year ORDER BY max_new_cases_per_million DESC NULLS LAST) AS INT)
             AS rank
  FROM g
)
SELECT location, year, max_new_cases_per_million, total_population_in_millions,
       max_new_cases_percentage, rank
FROM r WHERE rank = 1
"""

DEATHS_BY_GROUP_YEAR = """
SELECT continent, CAST(year(date) AS INT) AS year,
       sum(coalesce(total_deaths, 0.0)) AS total_deaths
FROM daily_panel
WHERE continent IS NOT NULL AND location IS NOT NULL
GROUP BY continent, year(date)
"""

DEATHS_BY_GROUP_YEAR_LAST = """
WITH v AS (
  SELECT continent, CAST(year(date) AS INT) AS year, location, date, total_deaths
  FROM daily_panel
  WHERE continent IS NOT NULL AND location IS NOT NULL
), l AS (
  SELECT continent, year, location,
         arg_max(total_deaths, (date, total_deaths))
             FILTER (WHERE total_deaths IS NOT NULL AND NOT isnan(total_deaths)) AS last_value
  FROM v GROUP BY continent, year, location
)
SELECT continent, year, coalesce(sum(last_value), 0.0) AS total_deaths,
       count(last_value) AS n_locations
FROM l GROUP BY continent, year
"""

MONTHLY_FATALITY_RATE = over_clean("""
SELECT continent, location, CAST(month(date) AS INT) AS month, CAST(year(date) AS INT) AS year,
       avg(CASE WHEN total_cases > 0 THEN total_deaths / total_cases END) AS avg_cfr
FROM clean
GROUP BY continent, location, year(date), month(date)
HAVING avg(CASE WHEN total_cases > 0 THEN total_deaths / total_cases END) IS NOT NULL
""")

MORTALITY_HOSPITAL_MONTHLY = over_clean("""
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       sum(excess_mortality) AS total_excess_mortality,
       avg(excess_mortality_cumulative_per_million) AS avg_excess_mortality_per_million,
       avg(icu_patients) AS avg_icu_patients,
       avg(hosp_patients) AS avg_hosp_patients
FROM clean GROUP BY year(date), month(date)
""")

ENTITY_MORTALITY_HOSPITAL = over_clean(f"""
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       sum(excess_mortality) AS total_excess_mortality,
       avg(excess_mortality_cumulative_per_million) AS avg_excess_mortality_per_million,
       avg(icu_patients) AS avg_icu_patients,
       avg(hosp_patients) AS avg_hosp_patients
FROM clean
WHERE location IN {_BUSIEST.format(n=1)}
GROUP BY year(date), month(date)
""")

DAILY_HOSPITAL_LOAD = over_clean("""
SELECT date, strftime(date, '%m-%d') AS date_label,
       sum(hosp_patients) AS hosp_patients, sum(icu_patients) AS icu_patients
FROM clean
WHERE date BETWEEN DATE '2020-05-28' AND DATE '2020-08-28'
   OR date BETWEEN DATE '2021-05-28' AND DATE '2021-08-28'
GROUP BY date
""")

HOSPITAL_LOAD_BY_PERIOD = over_clean("""
SELECT CAST(CASE WHEN date <= DATE '2020-08-28' THEN 2020 ELSE 2021 END AS INT) AS period,
       date, strftime(date, '%m-%d') AS date_label,
       sum(hosp_patients) AS hosp_patients, sum(icu_patients) AS icu_patients
FROM clean
WHERE date BETWEEN DATE '2020-05-28' AND DATE '2020-08-28'
   OR date BETWEEN DATE '2021-05-28' AND DATE '2021-08-28'
GROUP BY date
""")

REPRODUCTION_BY_GROUP = over_clean("""
SELECT continent, avg(reproduction_rate) AS avg_reproduction_rate
FROM clean
WHERE date BETWEEN DATE '2020-07-03' AND DATE '2022-08-05' AND continent <> 'OWID'
GROUP BY continent
""")

VACCINATION_COVERAGE = over_clean("""
WITH g AS (
  SELECT location, sum(new_cases) AS total_new_cases,
         max(people_vaccinated) AS max_people_vaccinated,
         max(population) AS population_used
  FROM clean
  WHERE date BETWEEN DATE '2021-01-05' AND DATE '2024-01-05'
  GROUP BY location
)
SELECT *, max_people_vaccinated / nullif(population_used, 0) * 100 AS vaccinated_pct,
       100 - max_people_vaccinated / nullif(population_used, 0) * 100 AS unvaccinated_pct
FROM g
""")

VACCINATION_SHARE = over_clean(f"""
WITH g AS (
  SELECT location, sum(new_cases) AS total_new_cases,
         max(people_vaccinated) AS max_people_vaccinated,
         max(population) AS population_used
  FROM clean
  WHERE date BETWEEN DATE '2021-01-05' AND DATE '2024-01-05'
    AND location IN {_BUSIEST.format(n=2)}
  GROUP BY location
)
SELECT *, max_people_vaccinated / nullif(population_used, 0) * 100 AS vaccinated_pct,
       100 - max_people_vaccinated / nullif(population_used, 0) * 100 AS unvaccinated_pct
FROM g
""")

RISK_FACTOR_MEANS = over_clean("""
SELECT avg(CASE WHEN female_smokers <> 0 THEN female_smokers END) AS mean_female_smokers,
       avg(CASE WHEN male_smokers <> 0 THEN male_smokers END) AS mean_male_smokers,
       avg(CASE WHEN diabetes_prevalence <> 0 THEN diabetes_prevalence END) AS mean_diabetes_prevalence,
       avg(CASE WHEN cardiovasc_death_rate <> 0 THEN cardiovasc_death_rate END) AS mean_cardiovasc_death_rate
FROM clean WHERE date = DATE '2021-02-28'
""")

_EXCESS = """
SELECT CAST(row_number() OVER (ORDER BY excess_mortality_cumulative_per_million {dir}, location,
              female_smokers, male_smokers, diabetes_prevalence, cardiovasc_death_rate) AS INT) AS rank,
       location, excess_mortality_cumulative_per_million, female_smokers, male_smokers,
       diabetes_prevalence, cardiovasc_death_rate
FROM clean
WHERE date = DATE '2021-02-28' AND female_smokers <> 0 AND male_smokers <> 0
  AND diabetes_prevalence <> 0 AND cardiovasc_death_rate <> 0
ORDER BY rank LIMIT 5
"""

HIGHEST_EXCESS_MORTALITY = over_clean(_EXCESS.format(dir="DESC"))
LOWEST_EXCESS_MORTALITY = over_clean(_EXCESS.format(dir="ASC"))

EXCESS_MORTALITY_SIDES = over_clean(
    "SELECT 'highest' AS side, * FROM (" + _EXCESS.format(dir="DESC") + ")\nUNION ALL\n"
    "SELECT 'lowest' AS side, * FROM (" + _EXCESS.format(dir="ASC") + ")"
)

# The clean panel with its year and month partition columns, as written.
CLEAN_PANEL_WRITE = over_clean(
    "SELECT *, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month FROM clean"
)

# NULLs per column before cleaning and after (none remain after).
NULL_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS n_null_raw, 0::BIGINT AS n_null_clean FROM daily_panel"
    for c in ["iso_code", "continent", "location", "date"] + _HEAD + ["tests_units"] + _TAIL
)

RAW_PANEL = "SELECT * FROM daily_panel"
