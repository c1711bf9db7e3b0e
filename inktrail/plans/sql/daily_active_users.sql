FROM {{daily}} WHERE event_date >= DATE '2024-04-01' ORDER BY event_date
