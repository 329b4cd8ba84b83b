SELECT survey_id, classification, count(*) AS point_count,
       count(*) FILTER (return_number < 1 OR return_number > number_of_returns) AS bad_return_count,
       count(*) FILTER (return_number = 1 AND number_of_returns >= 1) AS first_count,
       count(*) FILTER (return_number = number_of_returns AND return_number >= 1) AS last_count,
       min(z) AS min_z, max(z) AS max_z, avg(intensity) AS mean_intensity
FROM points
GROUP BY ROLLUP (survey_id, classification)
