-- Missing and malformed values per raw column of both feeds.
SELECT 'hitting' AS feed, 'player_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE player_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(player_name AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(player_name AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(player_name AS VARCHAR) IS NOT NULL AND CAST(player_name AS VARCHAR) <> regexp_replace(CAST(player_name AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'position' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE position IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(position AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(position AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(position AS VARCHAR) IS NOT NULL AND CAST(position AS VARCHAR) <> regexp_replace(CAST(position AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'games' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE games IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(games AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(games AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(games AS VARCHAR) IS NOT NULL AND CAST(games AS VARCHAR) <> regexp_replace(CAST(games AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (games IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND games <> '--' AND lower(games) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'at_bat' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE at_bat IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(at_bat AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(at_bat AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(at_bat AS VARCHAR) IS NOT NULL AND CAST(at_bat AS VARCHAR) <> regexp_replace(CAST(at_bat AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (at_bat IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(at_bat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND at_bat <> '--' AND lower(at_bat) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'runs' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE runs IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(runs AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(runs AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(runs AS VARCHAR) IS NOT NULL AND CAST(runs AS VARCHAR) <> regexp_replace(CAST(runs AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (runs IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(runs, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND runs <> '--' AND lower(runs) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'hits' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE hits IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(hits AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(hits AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(hits AS VARCHAR) IS NOT NULL AND CAST(hits AS VARCHAR) <> regexp_replace(CAST(hits AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (hits IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hits, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND hits <> '--' AND lower(hits) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'double_2b' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE double_2b IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(double_2b AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(double_2b AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(double_2b AS VARCHAR) IS NOT NULL AND CAST(double_2b AS VARCHAR) <> regexp_replace(CAST(double_2b AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (double_2b IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(double_2b, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND double_2b <> '--' AND lower(double_2b) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'third_baseman' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE third_baseman IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(third_baseman AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(third_baseman AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(third_baseman AS VARCHAR) IS NOT NULL AND CAST(third_baseman AS VARCHAR) <> regexp_replace(CAST(third_baseman AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (third_baseman IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND third_baseman <> '--' AND lower(third_baseman) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'home_run' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE home_run IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(home_run AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(home_run AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(home_run AS VARCHAR) IS NOT NULL AND CAST(home_run AS VARCHAR) <> regexp_replace(CAST(home_run AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (home_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND home_run <> '--' AND lower(home_run) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'run_batted_in' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE run_batted_in IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(run_batted_in AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(run_batted_in AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(run_batted_in AS VARCHAR) IS NOT NULL AND CAST(run_batted_in AS VARCHAR) <> regexp_replace(CAST(run_batted_in AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (run_batted_in IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND run_batted_in <> '--' AND lower(run_batted_in) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'a_walk' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE a_walk IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(a_walk AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(a_walk AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(a_walk AS VARCHAR) IS NOT NULL AND CAST(a_walk AS VARCHAR) <> regexp_replace(CAST(a_walk AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (a_walk IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(a_walk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND a_walk <> '--' AND lower(a_walk) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'strikeouts' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE strikeouts IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(strikeouts AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(strikeouts AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(strikeouts AS VARCHAR) IS NOT NULL AND CAST(strikeouts AS VARCHAR) <> regexp_replace(CAST(strikeouts AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (strikeouts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND strikeouts <> '--' AND lower(strikeouts) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'stolen_base' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE stolen_base IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(stolen_base AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(stolen_base AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(stolen_base AS VARCHAR) IS NOT NULL AND CAST(stolen_base AS VARCHAR) <> regexp_replace(CAST(stolen_base AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (stolen_base IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND stolen_base <> '--' AND lower(stolen_base) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'caught_stealing' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE caught_stealing IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(caught_stealing AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(caught_stealing AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(caught_stealing AS VARCHAR) IS NOT NULL AND CAST(caught_stealing AS VARCHAR) <> regexp_replace(CAST(caught_stealing AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (caught_stealing IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND caught_stealing <> '--' AND lower(caught_stealing) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'on_base_percentage' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE on_base_percentage IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(on_base_percentage AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(on_base_percentage AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(on_base_percentage AS VARCHAR) IS NOT NULL AND CAST(on_base_percentage AS VARCHAR) <> regexp_replace(CAST(on_base_percentage AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (on_base_percentage IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND on_base_percentage <> '--' AND lower(on_base_percentage) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'slugging_percentage' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE slugging_percentage IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(slugging_percentage AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(slugging_percentage AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(slugging_percentage AS VARCHAR) IS NOT NULL AND CAST(slugging_percentage AS VARCHAR) <> regexp_replace(CAST(slugging_percentage AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (slugging_percentage IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND slugging_percentage <> '--' AND lower(slugging_percentage) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'on_base_plus_slugging' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE on_base_plus_slugging IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(on_base_plus_slugging AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(on_base_plus_slugging AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(on_base_plus_slugging AS VARCHAR) IS NOT NULL AND CAST(on_base_plus_slugging AS VARCHAR) <> regexp_replace(CAST(on_base_plus_slugging AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (on_base_plus_slugging IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND on_base_plus_slugging <> '--' AND lower(on_base_plus_slugging) <> 'nan') AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'year' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE year IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(year AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(year AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(year AS VARCHAR) IS NOT NULL AND CAST(year AS VARCHAR) <> regexp_replace(CAST(year AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'source_file' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE source_file IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(source_file AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(source_file AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(source_file AS VARCHAR) IS NOT NULL AND CAST(source_file AS VARCHAR) <> regexp_replace(CAST(source_file AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM batting_raw
UNION ALL
SELECT 'hitting' AS feed, 'ingested_at' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ingested_at IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(ingested_at AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS VARCHAR) IS NOT NULL AND CAST(ingested_at AS VARCHAR) <> regexp_replace(CAST(ingested_at AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM batting_raw
UNION ALL
SELECT 'pitching' AS feed, 'player_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE player_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(player_name AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(player_name AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(player_name AS VARCHAR) IS NOT NULL AND CAST(player_name AS VARCHAR) <> regexp_replace(CAST(player_name AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'win' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE win IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(win AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(win AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(win AS VARCHAR) IS NOT NULL AND CAST(win AS VARCHAR) <> regexp_replace(CAST(win AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (win IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(win, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND win <> '--' AND lower(win) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'loss' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE loss IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(loss AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(loss AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(loss AS VARCHAR) IS NOT NULL AND CAST(loss AS VARCHAR) <> regexp_replace(CAST(loss AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (loss IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(loss, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND loss <> '--' AND lower(loss) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'earned_run_average' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE earned_run_average IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(earned_run_average AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(earned_run_average AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(earned_run_average AS VARCHAR) IS NOT NULL AND CAST(earned_run_average AS VARCHAR) <> regexp_replace(CAST(earned_run_average AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (earned_run_average IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND earned_run_average <> '--' AND lower(earned_run_average) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'games_played' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE games_played IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(games_played AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(games_played AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(games_played AS VARCHAR) IS NOT NULL AND CAST(games_played AS VARCHAR) <> regexp_replace(CAST(games_played AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (games_played IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games_played, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND games_played <> '--' AND lower(games_played) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'games_started' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE games_started IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(games_started AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(games_started AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(games_started AS VARCHAR) IS NOT NULL AND CAST(games_started AS VARCHAR) <> regexp_replace(CAST(games_started AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (games_started IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games_started, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND games_started <> '--' AND lower(games_started) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'complete_game' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE complete_game IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(complete_game AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(complete_game AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(complete_game AS VARCHAR) IS NOT NULL AND CAST(complete_game AS VARCHAR) <> regexp_replace(CAST(complete_game AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (complete_game IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(complete_game, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND complete_game <> '--' AND lower(complete_game) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'shutout' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE shutout IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(shutout AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(shutout AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(shutout AS VARCHAR) IS NOT NULL AND CAST(shutout AS VARCHAR) <> regexp_replace(CAST(shutout AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (shutout IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(shutout, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND shutout <> '--' AND lower(shutout) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'save' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE save IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(save AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(save AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(save AS VARCHAR) IS NOT NULL AND CAST(save AS VARCHAR) <> regexp_replace(CAST(save AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (save IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(save, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND save <> '--' AND lower(save) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'save_opportunity' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE save_opportunity IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(save_opportunity AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(save_opportunity AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(save_opportunity AS VARCHAR) IS NOT NULL AND CAST(save_opportunity AS VARCHAR) <> regexp_replace(CAST(save_opportunity AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (save_opportunity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND save_opportunity <> '--' AND lower(save_opportunity) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'innings_pitched' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE innings_pitched IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(innings_pitched AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(innings_pitched AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(innings_pitched AS VARCHAR) IS NOT NULL AND CAST(innings_pitched AS VARCHAR) <> regexp_replace(CAST(innings_pitched AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (innings_pitched IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND innings_pitched <> '--' AND lower(innings_pitched) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'hit' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE hit IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(hit AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(hit AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(hit AS VARCHAR) IS NOT NULL AND CAST(hit AS VARCHAR) <> regexp_replace(CAST(hit AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (hit IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hit, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND hit <> '--' AND lower(hit) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'run' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE run IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(run AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(run AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(run AS VARCHAR) IS NOT NULL AND CAST(run AS VARCHAR) <> regexp_replace(CAST(run AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND run <> '--' AND lower(run) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'earned_run' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE earned_run IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(earned_run AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(earned_run AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(earned_run AS VARCHAR) IS NOT NULL AND CAST(earned_run AS VARCHAR) <> regexp_replace(CAST(earned_run AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (earned_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(earned_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND earned_run <> '--' AND lower(earned_run) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'home_run' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE home_run IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(home_run AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(home_run AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(home_run AS VARCHAR) IS NOT NULL AND CAST(home_run AS VARCHAR) <> regexp_replace(CAST(home_run AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (home_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND home_run <> '--' AND lower(home_run) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'hit_batsmen' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE hit_batsmen IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(hit_batsmen AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(hit_batsmen AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(hit_batsmen AS VARCHAR) IS NOT NULL AND CAST(hit_batsmen AS VARCHAR) <> regexp_replace(CAST(hit_batsmen AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (hit_batsmen IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND hit_batsmen <> '--' AND lower(hit_batsmen) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'base_on_balls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE base_on_balls IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(base_on_balls AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(base_on_balls AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(base_on_balls AS VARCHAR) IS NOT NULL AND CAST(base_on_balls AS VARCHAR) <> regexp_replace(CAST(base_on_balls AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (base_on_balls IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND base_on_balls <> '--' AND lower(base_on_balls) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'strikeouts' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE strikeouts IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(strikeouts AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(strikeouts AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(strikeouts AS VARCHAR) IS NOT NULL AND CAST(strikeouts AS VARCHAR) <> regexp_replace(CAST(strikeouts AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (strikeouts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND strikeouts <> '--' AND lower(strikeouts) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'whip' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE whip IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(whip AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(whip AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(whip AS VARCHAR) IS NOT NULL AND CAST(whip AS VARCHAR) <> regexp_replace(CAST(whip AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (whip IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(whip, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(whip, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND whip <> '--' AND lower(whip) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'avg' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE avg IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(avg AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(avg AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(avg AS VARCHAR) IS NOT NULL AND CAST(avg AS VARCHAR) <> regexp_replace(CAST(avg AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       COUNT(*) FILTER (WHERE (avg IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(avg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(avg, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AND avg <> '--' AND lower(avg) <> 'nan') AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'year' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE year IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(year AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(year AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(year AS VARCHAR) IS NOT NULL AND CAST(year AS VARCHAR) <> regexp_replace(CAST(year AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'source_file' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE source_file IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(source_file AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(source_file AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(source_file AS VARCHAR) IS NOT NULL AND CAST(source_file AS VARCHAR) <> regexp_replace(CAST(source_file AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM pitching_raw
UNION ALL
SELECT 'pitching' AS feed, 'ingested_at' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ingested_at IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS VARCHAR) = '--') AS dash_count, COUNT(*) FILTER (WHERE lower(CAST(ingested_at AS VARCHAR)) = 'nan') AS nan_count,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS VARCHAR) IS NOT NULL AND CAST(ingested_at AS VARCHAR) <> regexp_replace(CAST(ingested_at AS VARCHAR), '^\s+|\s+$', '', 'g')) AS padded_count,
       0 AS bad_count
FROM pitching_raw
