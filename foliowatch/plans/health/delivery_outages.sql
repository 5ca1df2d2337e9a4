WITH silences AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS silent_from, arrived_at AS silent_until
    FROM page_creations
    QUALIFY silent_until > silent_from + INTERVAL 5 MINUTE
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       (SELECT count(*) FROM page_creations
        WHERE dt > silent_from AND dt < silent_until AND arrived_at >= silent_until) AS held_rows
FROM silences
