SELECT count(*) AS active_days, max(mean_dau) AS mean_dau, max(stddev_dau) AS stddev_dau
FROM {{recent_days}}
