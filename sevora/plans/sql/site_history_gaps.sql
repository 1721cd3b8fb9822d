, placed AS (
  SELECT location_id, round(log_order * (SELECT count(*) FROM first_app))::BIGINT AS place FROM survivors),
gaps AS (
  SELECT location_id, place - lag(place) OVER (PARTITION BY location_id ORDER BY place) AS gap FROM placed)
SELECT location_id, count(*)::BIGINT AS incidents, min(gap) AS min_gap, median(gap)::DOUBLE AS median_gap,
       avg(gap)::DOUBLE AS mean_gap, max(gap) AS max_gap, stddev_samp(gap)::DOUBLE AS std_gap,
       (stddev_samp(gap) / avg(gap))::DOUBLE AS burstiness
FROM gaps GROUP BY location_id
