-- uses: score_stream
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (error = 'malformed') AS n_malformed, count(*) FILTER (error <> 'malformed') AS n_invalid,
       count(*) FILTER (error IS NULL) AS n_scored, round(coalesce(sum(predicted_sales), 0), 2) AS predicted_total
FROM score_stream
GROUP BY hour_start
