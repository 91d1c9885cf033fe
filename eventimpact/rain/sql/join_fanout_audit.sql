WITH per_row AS (
    SELECT t.city, count(w.event_id) AS matches, count(*) FILTER (t.state <> w.state) AS across
    FROM (SELECT *, row_number() OVER () AS row_id FROM traffic_events) t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    GROUP BY t.row_id, t.city
)
SELECT city, count(*) AS traffic_rows, count(*) FILTER (matches > 0) AS wet_rows,
    sum(greatest(matches, 1))::BIGINT AS joined_rows, max(matches) AS max_matches,
    sum(across)::BIGINT AS cross_state_pairs, joined_rows / traffic_rows AS fanout
FROM per_row
GROUP BY city
