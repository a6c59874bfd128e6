WITH views AS (
    SELECT user_id, ts, max(event_id) AS view_id
    FROM events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
)
SELECT p.event_id, p.user_id, p.ts, p.value, v.view_id, v.ts AS view_ts
FROM events p
ASOF LEFT JOIN views v ON p.user_id = v.user_id AND p.ts > v.ts
WHERE p.event_type = 'purchase'
