WITH known AS (
    SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
signups AS (SELECT user_id, ts AS start FROM known WHERE event_type = 'signup'),
viewed AS (
    SELECT s.user_id, s.start, min(e.ts) AS ts
    FROM signups s JOIN known e ON e.user_id = s.user_id AND e.event_type = 'view' AND e.ts > s.start
    GROUP BY s.user_id, s.start
),
clicked AS (
    SELECT s.user_id, s.start, min(e.ts) AS ts
    FROM viewed s JOIN known e ON e.user_id = s.user_id AND e.event_type = 'click' AND e.ts > s.ts
    GROUP BY s.user_id, s.start
),
bought AS (
    SELECT s.user_id, s.start, min(e.ts) AS ts
    FROM clicked s JOIN known e ON e.user_id = s.user_id AND e.event_type = 'purchase' AND e.ts > s.ts
    GROUP BY s.user_id, s.start
),
reached AS (
    SELECT user_id, 0 AS step FROM known
    UNION ALL SELECT user_id, 1 FROM signups
    UNION ALL SELECT user_id, 2 FROM viewed WHERE ts <= start + INTERVAL 24 HOUR
    UNION ALL SELECT user_id, 3 FROM clicked WHERE ts <= start + INTERVAL 24 HOUR
    UNION ALL SELECT user_id, 4 FROM bought WHERE ts <= start + INTERVAL 24 HOUR
)
SELECT user_id, CAST(max(step) AS INTEGER) AS steps FROM reached GROUP BY user_id
