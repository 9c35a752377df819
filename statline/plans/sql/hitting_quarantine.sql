-- Raw hitting rows the cleaning drops or damages, with the first reason and the bad columns.
WITH f AS (
  SELECT *, (player_name IS NOT NULL AND position IS NOT NULL AND games IS NOT NULL AND at_bat IS NOT NULL AND runs IS NOT NULL AND hits IS NOT NULL AND double_2b IS NOT NULL AND third_baseman IS NOT NULL AND home_run IS NOT NULL AND run_batted_in IS NOT NULL AND a_walk IS NOT NULL AND strikeouts IS NOT NULL AND stolen_base IS NOT NULL AND caught_stealing IS NOT NULL AND on_base_percentage IS NOT NULL AND slugging_percentage IS NOT NULL AND on_base_plus_slugging IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan') AS ok_complete, (player_name IS NULL OR player_name IN ('? Mercado')) AS is_excluded, list_filter([CASE WHEN (games IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'games' END, CASE WHEN (at_bat IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(at_bat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'at_bat' END, CASE WHEN (runs IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(runs, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'runs' END, CASE WHEN (hits IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hits, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'hits' END, CASE WHEN (double_2b IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(double_2b, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'double_2b' END, CASE WHEN (third_baseman IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'third_baseman' END, CASE WHEN (home_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'home_run' END, CASE WHEN (run_batted_in IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'run_batted_in' END, CASE WHEN (a_walk IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(a_walk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'a_walk' END, CASE WHEN (strikeouts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'strikeouts' END, CASE WHEN (stolen_base IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'stolen_base' END, CASE WHEN ((caught_stealing IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND caught_stealing NOT IN ('--')) THEN 'caught_stealing' END, CASE WHEN (on_base_percentage IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'on_base_percentage' END, CASE WHEN (slugging_percentage IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'slugging_percentage' END, CASE WHEN (on_base_plus_slugging IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'on_base_plus_slugging' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM batting_raw
)
SELECT CASE WHEN NOT ok_complete THEN 'incomplete' WHEN is_excluded THEN 'excluded_name' ELSE 'bad_value' END AS reason,
       bad_columns, player_name, position, games, at_bat, runs, hits, double_2b, third_baseman, home_run, run_batted_in, a_walk, strikeouts, stolen_base, caught_stealing, on_base_percentage, slugging_percentage, on_base_plus_slugging, year, source_file, ingested_at
FROM f
WHERE NOT ok_complete OR is_excluded OR len(bad_columns) > 0
