WITH RECURSIVE areas AS (
    SELECT equipment_id, min(area) AS area FROM equipment_metadata WHERE area IS NOT NULL GROUP BY 1
), stops AS (
    SELECT equipment_id, start_ts, area, max(end_ts) AS end_ts
    FROM downtime_events JOIN areas USING (equipment_id)
    WHERE end_ts > start_ts
    GROUP BY 1, 2, 3
), links AS (
    SELECT s.equipment_id, s.start_ts, s.area, p.equipment_id AS parent_id, p.start_ts AS parent_ts
    FROM stops s LEFT JOIN stops p ON p.area = s.area AND p.equipment_id <> s.equipment_id
        AND p.start_ts < s.start_ts AND p.start_ts >= s.start_ts - INTERVAL 60 MINUTE
        AND p.end_ts > s.start_ts
    QUALIFY row_number() OVER (
        PARTITION BY s.equipment_id, s.start_ts ORDER BY p.start_ts DESC, p.equipment_id
    ) = 1
), chains AS (
    SELECT equipment_id, start_ts, area,
        equipment_id AS root_equipment_id, start_ts AS root_start_ts, 0 AS depth
    FROM links WHERE parent_ts IS NULL
    UNION ALL
    SELECT l.equipment_id, l.start_ts, l.area, root_equipment_id, root_start_ts, depth + 1
    FROM links l JOIN chains c ON c.equipment_id = l.parent_id AND c.start_ts = l.parent_ts
)
SELECT * FROM chains
