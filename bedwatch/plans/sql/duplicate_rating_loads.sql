SELECT hospital, day, COUNT(*) AS copies, COUNT(DISTINCT rating) AS ratings
FROM rating
GROUP BY hospital, day
HAVING COUNT(*) > 1
