-- uses: active_matrix_rows, checked_records
WITH training AS (
    SELECT feature, place, count(*) AS n_train, avg(features[place]) AS train_mean,
           stddev_samp(features[place]) AS train_std, min(features[place]) AS low, max(features[place]) AS high
    FROM active_matrix_rows, feature_names
    GROUP BY ALL
)
SELECT feature, n_train, count(*) AS n_requests, train_mean, avg(features[place]) AS request_mean,
       train_std, stddev_samp(features[place]) AS request_std,
       (request_mean - train_mean) / nullif(train_std, 0) AS shift,
       count(*) FILTER (features[place] NOT BETWEEN low - 1e-9 AND high + 1e-9) AS n_outside
FROM checked_records, training
WHERE error IS NULL
GROUP BY feature, n_train, train_mean, train_std
