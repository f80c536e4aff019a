"""Reference SQL (DuckDB) for the roll-ups in ``aggregates``."""

from panelkit.operators.dedup_sql import over_keyed

COUNTRY_MONTHLY_TOTALS = over_keyed("""
SELECT iso_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_rows, count(DISTINCT location) AS n_locations,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, sum(new_vaccinations) AS new_vaccinations
FROM keyed GROUP BY iso_code, year(date), month(date)
""")
