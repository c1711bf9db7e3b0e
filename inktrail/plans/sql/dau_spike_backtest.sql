SELECT
    event_date,
    dau,
    count(*) OVER baseline AS baseline_days,
    avg(dau) OVER baseline + 2 * stddev_pop(dau) OVER baseline AS spike_threshold,
    dau > spike_threshold + 1e-9 AS is_spike
FROM {{daily}}
WINDOW baseline AS (ORDER BY event_date RANGE INTERVAL 29 DAYS PRECEDING)
