-- Raw hitting rows with a value in every column.
SELECT *
FROM batting_raw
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
