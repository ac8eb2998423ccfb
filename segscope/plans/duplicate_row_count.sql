SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM viewing_activity)) AS BIGINT) AS duplicate_rows
FROM viewing_activity
