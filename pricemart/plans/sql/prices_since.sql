-- uses: stage_prices
SELECT *, max(loaded_at) OVER () AS next_cursor
FROM stage_prices
WHERE loaded_at > (SELECT max(loaded_at) FROM prices_raw) - INTERVAL 24 HOURS
