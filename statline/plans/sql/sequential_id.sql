-- Every raw hitting row numbered by name, then every other column in table order.
SELECT row_number() OVER (ORDER BY player_name ASC NULLS FIRST, position ASC NULLS FIRST, games ASC NULLS FIRST, at_bat ASC NULLS FIRST, runs ASC NULLS FIRST, hits ASC NULLS FIRST, double_2b ASC NULLS FIRST, third_baseman ASC NULLS FIRST, home_run ASC NULLS FIRST, run_batted_in ASC NULLS FIRST, a_walk ASC NULLS FIRST, strikeouts ASC NULLS FIRST, stolen_base ASC NULLS FIRST, caught_stealing ASC NULLS FIRST, on_base_percentage ASC NULLS FIRST, slugging_percentage ASC NULLS FIRST, on_base_plus_slugging ASC NULLS FIRST, year ASC NULLS FIRST, source_file ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS id, *
FROM batting_raw
