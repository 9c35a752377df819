-- OPS by a hitter's seasons of experience.
WITH hit_kept AS (
  SELECT * FROM batting_raw
  WHERE player_name IS NOT NULL
  AND position IS NOT NULL
  AND games IS NOT NULL
  AND at_bat IS NOT NULL
  AND runs IS NOT NULL
  AND hits IS NOT NULL
  AND double_2b IS NOT NULL
  AND third_baseman IS NOT NULL
  AND home_run IS NOT NULL
  AND run_batted_in IS NOT NULL
  AND a_walk IS NOT NULL
  AND strikeouts IS NOT NULL
  AND stolen_base IS NOT NULL
  AND caught_stealing IS NOT NULL
  AND on_base_percentage IS NOT NULL
  AND slugging_percentage IS NOT NULL
  AND on_base_plus_slugging IS NOT NULL
  AND year IS NOT NULL
  AND source_file IS NOT NULL
  AND ingested_at IS NOT NULL
  AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND player_name NOT IN ('? Mercado')
), hit_typed AS (
  SELECT
    position AS "Position",
    CASE WHEN regexp_full_match(regexp_replace(games, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Games",
    CASE WHEN regexp_full_match(regexp_replace(runs, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Runs",
    CASE WHEN regexp_full_match(regexp_replace(hits, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Hits",
    CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Strikeouts",
    year AS "Year",
    source_file AS "source_file",
    ingested_at AS "ingested_at",
    player_name AS "Player_name",
    CASE WHEN regexp_full_match(regexp_replace(at_bat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "AB",
    CASE WHEN regexp_full_match(regexp_replace(double_2b, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Double_baseman",
    CASE WHEN regexp_full_match(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Third_baseman",
    CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Home_run",
    CASE WHEN regexp_full_match(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "RBI",
    CASE WHEN regexp_full_match(regexp_replace(a_walk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Walks",
    CASE WHEN regexp_full_match(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Stolen_base",
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN caught_stealing IN ('--') THEN NULL ELSE caught_stealing END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(CASE WHEN caught_stealing IN ('--') THEN NULL ELSE caught_stealing END, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(CASE WHEN caught_stealing IN ('--') THEN NULL ELSE caught_stealing END, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Caught_stealing",
    CASE WHEN regexp_full_match(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "OBP",
    CASE WHEN regexp_full_match(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "SP",
    CASE WHEN regexp_full_match(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "OPS"
  FROM hit_kept
), hit_keyed AS (
  SELECT
    lower(trim(regexp_replace(nfc_normalize("Player_name"), '\s+', ' ', 'g'))) AS player_key,
    TRY_CAST(trim("Year") AS INTEGER) AS season,
    upper(trim("Position")) AS position,
    "Games" AS games, "AB" AS ab, "Runs" AS runs, "Hits" AS hits,
    "Double_baseman" AS doubles, "Third_baseman" AS triples, "Home_run" AS home_runs,
    "RBI" AS rbi, "Walks" AS walks, "Strikeouts" AS strikeouts, "Stolen_base" AS stolen_bases,
    "Caught_stealing" AS caught_stealing, "OBP" AS obp, "SP" AS slg, "OPS" AS ops,
    source_file, ingested_at
  FROM hit_typed
), hit_lines AS (
  SELECT * FROM hit_keyed
  WHERE season IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY player_key, season, position, games, ab
    ORDER BY ingested_at DESC, source_file DESC, runs DESC NULLS LAST, hits DESC NULLS LAST,
             doubles DESC NULLS LAST, triples DESC NULLS LAST, home_runs DESC NULLS LAST,
             rbi DESC NULLS LAST, walks DESC NULLS LAST, strikeouts DESC NULLS LAST,
             stolen_bases DESC NULLS LAST, caught_stealing DESC NULLS LAST, obp DESC NULLS LAST,
             slg DESC NULLS LAST, ops DESC NULLS LAST) = 1
), seasons AS (
  SELECT player_key, season, coalesce(sum(ab), 0) AS ab, coalesce(sum(hits), 0) AS hits, coalesce(sum(doubles), 0) AS doubles,
         coalesce(sum(triples), 0) AS triples, coalesce(sum(home_runs), 0) AS home_runs, coalesce(sum(walks), 0) AS walks
  FROM hit_lines GROUP BY ALL HAVING sum(ab) > 0
), rated AS (
  SELECT *, (hits + walks) / nullif(ab + walks, 0) + (hits + doubles + 2 * triples + 3 * home_runs) / nullif(ab, 0) AS ops FROM seasons
), placed AS (
  SELECT *, row_number() OVER career AS experience, ops - lag(ops) OVER career AS change
  FROM rated WINDOW career AS (PARTITION BY player_key ORDER BY season)
), pooled AS (
  SELECT experience, count(*) AS hitters, sum(ab) AS ab, sum(hits) AS hits, sum(doubles) AS doubles, sum(triples) AS triples,
         sum(home_runs) AS home_runs, sum(walks) AS walks, avg(change) AS mean_ops_change
  FROM placed GROUP BY experience
)
SELECT experience, hitters, ab, (hits + walks) / nullif(ab + walks, 0) + (hits + doubles + 2 * triples + 3 * home_runs) / nullif(ab, 0) AS ops, mean_ops_change FROM pooled
