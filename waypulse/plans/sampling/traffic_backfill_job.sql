WITH samples AS {{traffic_sampling_job}}, events AS (
    SELECT road_id, recorded_at, 'sampled' AS kind FROM samples
    UNION ALL
    SELECT DISTINCT road_id, recorded_at, 'inserted' FROM samples ANTI JOIN traffic_data USING (road_id, recorded_at)
    UNION ALL
    SELECT road_id, recorded_at, 'stored' FROM traffic_data
)
SELECT road_id, count(*) FILTER (kind = 'sampled') AS sampled, count(*) FILTER (kind = 'inserted') AS inserted,
       sampled - inserted AS skipped, count(*) FILTER (kind <> 'sampled') AS total_rows,
       max(recorded_at) FILTER (kind <> 'sampled') AS latest_at
FROM roads LEFT JOIN events USING (road_id)
GROUP BY road_id
