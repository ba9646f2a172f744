SELECT rating, COUNT(*) AS rating_rows, COUNT(DISTINCT hospital) AS hospitals
FROM rating
WHERE day = (SELECT MAX(day) FROM rating)
GROUP BY rating
