WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), sites AS (
    -- 50 km are less than one degree of latitude.
    SELECT DISTINCT station_id, lat, lng, floor(lat) + unnest([-1, 0, 1]) AS belt
    FROM weather_events
    WHERE station_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
), nearest AS (
    SELECT t.event_id, s.station_id AS nearest_station_id,
        2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - t.lat) / 2) ** 2
            + cos(radians(t.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - t.lng) / 2) ** 2)))
            AS distance_km
    FROM (
        FROM current_traffic WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
    ) t
    JOIN sites s ON s.belt = floor(t.lat)
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY distance_km, s.station_id) = 1
)
SELECT event_id, nearest_station_id, distance_km,
    if(nearest_station_id IS NULL, NULL, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.station_id = nearest_station_id AND t.start_time BETWEEN w.start_time AND w.end_time
    )) AS rain_at_nearest,
    if(t.station_id IS NULL, NULL, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.station_id = t.station_id AND t.start_time BETWEEN w.start_time AND w.end_time
    )) AS rain_at_assigned
FROM current_traffic t
LEFT JOIN nearest USING (event_id)
