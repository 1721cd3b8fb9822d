SELECT 'train' AS table_name, location, count(DISTINCT id)::BIGINT AS distinct_ids FROM train WHERE location IS NOT NULL GROUP BY location
UNION ALL
SELECT 'test', location, count(DISTINCT id)::BIGINT FROM test WHERE location IS NOT NULL GROUP BY location
