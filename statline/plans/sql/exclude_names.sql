-- Raw hitting rows whose name is present and not excluded.
SELECT *
FROM batting_raw
WHERE player_name IS NOT NULL AND player_name NOT IN ('? Mercado')
