-- Exactly repeated raw lines per delivered file, both feeds.
WITH hg AS (
  SELECT source_file, player_name, position, games, at_bat, runs, hits, double_2b, third_baseman, home_run,
         run_batted_in, a_walk, strikeouts, stolen_base, caught_stealing, on_base_percentage,
         slugging_percentage, on_base_plus_slugging, year, ingested_at, COUNT(*) AS n
  FROM batting_raw
  GROUP BY source_file, player_name, position, games, at_bat, runs, hits, double_2b, third_baseman, home_run,
           run_batted_in, a_walk, strikeouts, stolen_base, caught_stealing, on_base_percentage,
           slugging_percentage, on_base_plus_slugging, year, ingested_at
  HAVING COUNT(*) > 1
), pg AS (
  SELECT source_file, COUNT(*) AS n
  FROM pitching_raw
  GROUP BY source_file, player_name, win, loss, earned_run_average, games_played, games_started, complete_game,
           shutout, save, save_opportunity, innings_pitched, hit, run, earned_run, home_run, hit_batsmen,
           base_on_balls, strikeouts, whip, avg, year, ingested_at
  HAVING COUNT(*) > 1
)
SELECT 'hitting' AS feed, source_file, COUNT(*) AS repeated_groups, SUM(n - 1) AS extra_copies FROM hg GROUP BY source_file
UNION ALL
SELECT 'pitching', source_file, COUNT(*), SUM(n - 1) FROM pg GROUP BY source_file
