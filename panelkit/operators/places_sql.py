"""Reference SQL (DuckDB) for the place operators in ``places``."""

from panelkit.schema import PANEL_COLUMNS

_NORM = "lower(regexp_replace(trim(nfc_normalize({x})), '\\s+', ' ', 'g'))"

PLACE_NAME_RESOLUTION = f"""
WITH names AS (
  SELECT place_id, location AS name FROM places
  UNION ALL
  SELECT place_id, unnest(aliases) AS name FROM places),
keys AS (SELECT DISTINCT place_id, {_NORM.format(x='name')} AS key FROM names WHERE name IS NOT NULL),
locs AS (SELECT DISTINCT location FROM daily_panel)
SELECT l.location, min(k.place_id) AS place_id, count(DISTINCT k.place_id) AS n_matches
FROM locs l LEFT JOIN keys k ON k.key = {_NORM.format(x='l.location')}
GROUP BY l.location
"""

PANEL_WITH_PLACE_ATTRIBUTES = f"""
WITH p AS (SELECT location, arg_min(place_id, place_id) AS place_id, arg_min(place_type, place_id) AS place_type
           FROM places GROUP BY location)
SELECT {", ".join("d." + c for c in PANEL_COLUMNS)}, p.place_id, p.place_type, c.country_name, c.income_group,
       c.median_age, c.population AS country_population
FROM daily_panel d LEFT JOIN p USING (location) LEFT JOIN countries c ON c.iso_code = d.iso_code
"""

PLACE_ALIAS_CONFLICTS = f"""
WITH names AS (
  SELECT place_id, location AS name, 0 AS kind, 0 AS n FROM places
  UNION ALL SELECT place_id, unnest(aliases), 1, 0 FROM places
  UNION ALL SELECT place_id, name, 2, 1 FROM place_names WHERE place_id IN (SELECT place_id FROM places)),
keys AS (SELECT {_NORM.format(x='name')} AS key, place_id, min(kind) AS kind, CAST(sum(n) AS BIGINT) AS n_reports
         FROM names WHERE name IS NOT NULL GROUP BY ALL),
shared AS (SELECT * FROM keys QUALIFY count(*) OVER (PARTITION BY key) > 1),
locs AS (SELECT DISTINCT location FROM daily_panel)
SELECT l.location, s.place_id, p.location AS place_location,
       CASE s.kind WHEN 0 THEN 'location' WHEN 1 THEN 'alias' ELSE 'report' END AS matched_by, s.n_reports
FROM locs l JOIN shared s ON s.key = {_NORM.format(x='l.location')} JOIN places p ON p.place_id = s.place_id
"""
