-- Raw headers of both feeds against the required columns: keep, moved, extra, missing, collision.
WITH required(feed, name_key, output_name, role) AS (VALUES
  ('hitting', 'player_name', 'Player_name', 'moved'),
  ('hitting', 'position', 'Position', 'keep'),
  ('hitting', 'games', 'Games', 'keep'),
  ('hitting', 'at_bat', 'AB', 'moved'),
  ('hitting', 'runs', 'Runs', 'keep'),
  ('hitting', 'hits', 'Hits', 'keep'),
  ('hitting', 'double_2b', 'Double_baseman', 'moved'),
  ('hitting', 'third_baseman', 'Third_baseman', 'moved'),
  ('hitting', 'home_run', 'Home_run', 'moved'),
  ('hitting', 'run_batted_in', 'RBI', 'moved'),
  ('hitting', 'a_walk', 'Walks', 'moved'),
  ('hitting', 'strikeouts', 'Strikeouts', 'keep'),
  ('hitting', 'stolen_base', 'Stolen_base', 'moved'),
  ('hitting', 'caught_stealing', 'Caught_stealing', 'moved'),
  ('hitting', 'on_base_percentage', 'OBP', 'moved'),
  ('hitting', 'slugging_percentage', 'SP', 'moved'),
  ('hitting', 'on_base_plus_slugging', 'OPS', 'moved'),
  ('pitching', 'player_name', 'Player_name', 'moved'),
  ('pitching', 'win', 'Win', 'keep'),
  ('pitching', 'loss', 'Loss', 'keep'),
  ('pitching', 'earned_run_average', 'Earned_run_Average', 'moved'),
  ('pitching', 'games_played', 'Games_played', 'moved'),
  ('pitching', 'games_started', 'Games_started', 'moved'),
  ('pitching', 'complete_game', 'Complete_Game', 'moved'),
  ('pitching', 'shutout', 'Shutout', 'keep'),
  ('pitching', 'save', 'Save', 'keep'),
  ('pitching', 'save_opportunity', 'Save_Opportunity', 'moved'),
  ('pitching', 'innings_pitched', 'Innings_Pitched', 'moved'),
  ('pitching', 'hit', 'Hit', 'keep'),
  ('pitching', 'run', 'Run', 'keep'),
  ('pitching', 'earned_run', 'Earned_run', 'moved'),
  ('pitching', 'home_run', 'Home_run', 'moved'),
  ('pitching', 'hit_batsmen', 'Hit_Batsmen', 'moved'),
  ('pitching', 'base_on_balls', 'Base_on_balls', 'moved'),
  ('pitching', 'strikeouts', 'Strikeouts', 'keep'),
  ('pitching', 'whip', 'WHIP', 'keep'),
  ('pitching', 'avg', 'AVG', 'keep')
), cols AS (
  SELECT CASE table_name WHEN 'batting_raw' THEN 'hitting' ELSE 'pitching' END AS feed,
         CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS raw_name, lower(trim(column_name)) AS name_key
  FROM information_schema.columns WHERE table_name IN ('batting_raw', 'pitching_raw')
), counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY feed, name_key) AS same FROM cols
)
SELECT c.feed, c.ordinal, c.raw_name,
       COALESCE(r.output_name, trim(c.raw_name)) AS output_name,
       CASE WHEN c.same > 1 THEN 'collision' WHEN r.role IS NULL THEN 'extra' ELSE r.role END AS role
FROM counted c LEFT JOIN required r ON r.feed = c.feed AND r.name_key = c.name_key
UNION ALL
SELECT r.feed, NULL, NULL, r.output_name, 'missing'
FROM required r ANTI JOIN cols c ON r.feed = c.feed AND r.name_key = c.name_key
