"""Reference SQL (DuckDB) for the data-quality rule counts in ``validation``."""

from panelkit.schema import DOUBLE_COLUMNS

_NAN = " OR ".join(f"coalesce(isnan({c}), false)" for c in DOUBLE_COLUMNS)

PANEL_VALIDATION = f"""
WITH v AS (SELECT DISTINCT * FROM daily_panel),
k AS (SELECT location, date, count(*) AS versions FROM v GROUP BY location, date),
c AS (SELECT total_cases < max(total_cases) OVER (PARTITION BY location ORDER BY date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS dec FROM daily_panel)
SELECT 'exact_repeat' AS rule, (SELECT count(*) FROM daily_panel) - (SELECT count(*) FROM v) AS n_rows
UNION ALL SELECT 'key_conflict', (SELECT coalesce(sum(versions), 0) FROM k WHERE versions > 1)
UNION ALL SELECT 'negative_flow', (SELECT count(*) FROM daily_panel WHERE new_cases < 0 OR new_deaths < 0
                                    OR new_tests < 0 OR new_vaccinations < 0)
UNION ALL SELECT 'cumulative_decrease', (SELECT count_if(dec) FROM c)
UNION ALL SELECT 'rate_out_of_range', (SELECT count(*) FROM daily_panel WHERE positive_rate < 0 OR positive_rate > 1)
UNION ALL SELECT 'nan_value', (SELECT count(*) FROM daily_panel WHERE {_NAN})
UNION ALL SELECT 'missing_continent', (SELECT count(*) FROM daily_panel WHERE continent IS NULL)
UNION ALL SELECT 'missing_population', (SELECT count(*) FROM daily_panel WHERE population IS NULL)
"""
