-- with: typed
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS pet_category_id, name
FROM (SELECT DISTINCT pet_category AS name FROM typed WHERE pet_category IS NOT NULL)
