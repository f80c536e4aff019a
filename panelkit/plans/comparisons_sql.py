"""Reference SQL (DuckDB) for the reports in ``comparisons``."""

from panelkit.operators.dedup_sql import over_keyed

CASES_TO_DEATHS_LAG = over_keyed("""
WITH daily AS (SELECT iso_code, date, sum(new_cases_smoothed) AS c, sum(new_deaths_smoothed) AS d
               FROM keyed GROUP BY iso_code, date),
lags AS (SELECT iso_code, CAST(unnest(range(36)) AS INTEGER) AS lag_days FROM (SELECT DISTINCT iso_code FROM keyed)),
fits AS (
  SELECT l.iso_code, l.lag_days, count(b.d) AS n_pairs,
         CASE WHEN count(b.d) >= 30 AND min(a.c) FILTER (b.d IS NOT NULL) < max(a.c) FILTER (b.d IS NOT NULL)
                   AND min(b.d) < max(b.d) THEN corr(a.c, b.d) END AS correlation
  FROM lags l JOIN daily a ON a.iso_code = l.iso_code
  LEFT JOIN daily b ON b.iso_code = l.iso_code AND b.date = a.date + l.lag_days
  GROUP BY l.iso_code, l.lag_days),
top AS (SELECT *, max(correlation) OVER (PARTITION BY iso_code) AS best FROM fits)
SELECT iso_code, lag_days, n_pairs, correlation,
       coalesce(lag_days = min(lag_days) FILTER (correlation >= best - 1e-9) OVER (PARTITION BY iso_code), false) AS is_best
FROM top
""")

_FACTORS = ("female_smokers", "male_smokers", "diabetes_prevalence", "cardiovasc_death_rate")
_TRAITS = ("median_age", "hospital_beds_per_thousand")


def _known(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR {c} = 0 THEN NULL ELSE {c} END"


EXCESS_MORTALITY_RISK_FACTORS = f"""
WITH latest AS (
  SELECT location, arg_max(y, (date, y)) AS y
  FROM (SELECT location, date, excess_mortality_cumulative_per_million AS y FROM daily_panel)
  WHERE y IS NOT NULL AND NOT isnan(y) GROUP BY location),
place AS (SELECT location, min(iso_code) AS iso_code, {", ".join(f"max({_known(c)}) AS {c}" for c in _FACTORS)}
          FROM daily_panel GROUP BY location),
wide AS (SELECT l.y, p.*, {", ".join(f"{_known(c)} AS {c}" for c in _TRAITS)}
         FROM place p JOIN latest l USING (location) LEFT JOIN countries c ON c.iso_code = p.iso_code),
points AS ({" UNION ALL ".join(f"SELECT '{c}' AS factor, {c} AS x, y FROM wide WHERE {c} IS NOT NULL" for c in (*_FACTORS, *_TRAITS))}),
ranked AS (SELECT *,
    rank() OVER (PARTITION BY factor ORDER BY x) + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY factor ORDER BY y) + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS ry FROM points)
SELECT f.factor, count(x) AS n_locations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM (VALUES {", ".join(f"('{c}')" for c in (*_FACTORS, *_TRAITS))}) f(factor) LEFT JOIN ranked r ON r.factor = f.factor
GROUP BY f.factor
"""

GEOGRAPHIC_SPREAD = over_keyed("""
WITH located AS (SELECT location, min(continent) FILTER (continent <> 'OWID') AS continent FROM keyed
                 GROUP BY location HAVING min(continent) FILTER (continent <> 'OWID') IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM keyed),
monthly AS (SELECT location, CAST(date_trunc('month', date) AS DATE) AS month,
                   arg_max(total_cases, date) FILTER (total_cases <> 0) AS cases,
                   arg_max(total_deaths, date) FILTER (total_deaths <> 0) AS deaths
            FROM keyed GROUP BY ALL),
states AS (
  SELECT l.continent, m.month,
         coalesce(last_value(k.cases IGNORE NULLS) OVER w, 0.0) AS cases,
         coalesce(last_value(k.deaths IGNORE NULLS) OVER w, 0.0) AS deaths
  FROM located l CROSS JOIN months m LEFT JOIN monthly k ON k.location = l.location AND k.month = m.month
  WINDOW w AS (PARTITION BY l.location ORDER BY m.month)),
sums AS (SELECT continent, month, count_if(cases > 0) AS nc, count_if(deaths > 0) AS nd, sum(cases) AS c, sum(deaths) AS d
         FROM states GROUP BY continent, month)
SELECT continent, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month,
       nc AS n_locations_with_cases, nd AS n_locations_with_deaths, c AS total_cases, d AS total_deaths,
       c / nullif(sum(c) OVER (PARTITION BY sums.month), 0) AS case_share,
       d / nullif(sum(d) OVER (PARTITION BY sums.month), 0) AS death_share
FROM sums
""")

VACCINATION_ROLLOUT = """
WITH p AS (SELECT location, date, iso_code, CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people,
                  CASE WHEN isnan(population) THEN NULL ELSE population END AS population FROM daily_panel),
place AS (SELECT location, min(iso_code) AS iso_code, max(population) AS population, min(date) FILTER (people > 0) AS start
          FROM p GROUP BY location HAVING max(population) > 0 AND count_if(people > 0) > 0),
days AS (
  SELECT place.location, m.pct, min(p.date) FILTER (p.people * 100 >= m.pct * place.population) - any_value(place.start) AS days
  FROM place CROSS JOIN (VALUES (10), (40), (70)) m(pct) JOIN p ON p.location = place.location GROUP BY ALL)
SELECT coalesce(c.income_group, 'unknown') AS income_group, CAST(d.pct AS INTEGER) AS milestone_pct,
       count(*) AS n_locations, count(d.days) AS n_reached, CAST(median(d.days) AS DOUBLE) AS median_days
FROM days d JOIN place USING (location) LEFT JOIN countries c ON c.iso_code = place.iso_code
GROUP BY ALL
"""

VACCINATION_FATALITY = """
WITH single AS (
  SELECT location, date, continent, population, people_vaccinated, new_cases, new_deaths
  FROM (SELECT DISTINCT * FROM daily_panel) QUALIFY count(*) OVER (PARTITION BY location, date) = 1),
place AS (SELECT location, min(continent) AS continent, max(population) FILTER (NOT isnan(population)) AS population
          FROM single GROUP BY location),
days AS (SELECT *, coalesce(last_value(CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END IGNORE NULLS)
                            OVER (PARTITION BY location ORDER BY date), 0) AS people FROM single),
pairs AS (
  SELECT p.continent, a.people * 100 / p.population AS share, a.new_cases AS c, b.new_deaths AS d
  FROM days a JOIN days b ON b.location = a.location AND b.date = a.date + 14 JOIN place p ON p.location = a.location
  WHERE p.continent IS NOT NULL AND p.population > 0 AND NOT isnan(a.new_cases) AND NOT isnan(b.new_deaths))
SELECT continent, CASE WHEN share < 20 THEN 0 WHEN share < 40 THEN 20 WHEN share < 60 THEN 40 WHEN share < 80 THEN 60 ELSE 80 END AS coverage_from,
       count(*) AS n_pairs, sum(c) AS cases, sum(d) AS deaths, CASE WHEN sum(c) > 0 THEN sum(d) / sum(c) END AS fatality
FROM pairs GROUP BY ALL
"""

OUTBREAK_WAVES = over_keyed("""
WITH size AS (SELECT location, max(population) AS population FROM keyed GROUP BY location HAVING max(population) > 0),
weekly AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS monday, sum(new_cases) AS cases, sum(new_deaths) AS deaths
           FROM keyed GROUP BY ALL),
high AS (SELECT w.*, population FROM weekly w JOIN size USING (location) WHERE cases * 100000 >= 50 * population),
begun AS (SELECT *, coalesce(monday - lag(monday) OVER (PARTITION BY location ORDER BY monday) > 7, true) AS first FROM high),
numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY location ORDER BY monday) AS wave FROM begun)
SELECT location, min(monday) AS start_date, max(monday) + 6 AS end_date, count(*) AS n_weeks, sum(cases) AS cases, sum(deaths) AS deaths,
       min(monday) FILTER (cases = top) AS peak_week, max(cases) * 100000 / max(population) AS peak_per_100k
FROM (SELECT *, max(cases) OVER (PARTITION BY location, wave) AS top FROM numbered) GROUP BY location, wave
""")
