-- events whose type is not allowed
SELECT event_id, event_type FROM events
WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'purchase', 'signup', 'view')
