-- Files first noticed more than two hours after their hour folder closed.
SELECT source_file, feed, datehour, first_arrived_at, hours_late
FROM (SELECT source_file, min(feed) AS feed, min(datehour) AS datehour, min(arrived_at) AS first_arrived_at,
             epoch_us(min(arrived_at) - (strptime(min(datehour), '%Y-%m-%d-%H') + INTERVAL 1 HOUR)) / 3600e6
                 AS hours_late
      FROM file_arrivals GROUP BY source_file)
WHERE hours_late > 2
