WITH $checked
SELECT feed, date_trunc('hour', fetched_at) - to_hours(hours_back) AS window_start,
       count(*) AS payload_count, count(reason) AS bad_count,
       bad_count / payload_count AS bad_share
FROM (SELECT *, unnest(range(6)) AS hours_back FROM checked) GROUP BY 1, 2
