-- The days from 1 April 2024 on, with their common baseline.
SELECT
    *,
    avg(dau) OVER () AS mean_dau,
    stddev_pop(dau) OVER () AS stddev_dau,
    mean_dau + 2 * stddev_dau AS spike_threshold,
    dau > spike_threshold + 1e-9 AS is_spike
FROM {{daily}}
WHERE event_date >= DATE '2024-04-01'
