SELECT source_id, point_index,
       CASE classification WHEN 2 THEN 'ground' WHEN 6 THEN 'building' WHEN 17 THEN 'bridge' ELSE 'vegetation' END
           AS split_key,
       x, y, z
FROM points
WHERE classification IN (2, 3, 4, 5, 6, 17)
