-- For each five-minute slot of raw that gets loaded, its load: one follows every 501 rows or more.
WITH RECURSIVE slots AS (
    SELECT slot, sum(count(*)) OVER (ORDER BY slot)::BIGINT AS arrived
    FROM (SELECT time_bucket(INTERVAL 5 MINUTE, loaded_at) AS slot FROM raw)
    GROUP BY slot),
loads(load_no, arrived) AS (
    SELECT 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT load_no + 1, (SELECT min(arrived) FROM slots WHERE slots.arrived > loads.arrived + 500)
    FROM loads
    WHERE arrived IS NOT NULL)
SELECT slot, min(load_no) AS load_no FROM slots JOIN loads ON slots.arrived <= loads.arrived GROUP BY slot
