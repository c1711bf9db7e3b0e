SELECT
    count(*) AS total_files,
    count(*) FILTER (source_file NOT IN (SELECT source_file FROM ingested_files)) AS new_files
FROM event_files
WHERE ends_with(source_file, '.json')
