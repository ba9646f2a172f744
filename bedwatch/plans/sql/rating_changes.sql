WITH d AS (SELECT MAX(day) AS latest FROM rating),
e AS (SELECT MAX(day) AS prev FROM rating, d WHERE day < d.latest),
n AS (SELECT DISTINCT hospital, rating AS latest_rating FROM rating, d WHERE day = d.latest),
o AS (SELECT DISTINCT hospital, rating AS previous_rating FROM rating, e WHERE day = e.prev)
SELECT o.hospital, o.previous_rating, n.latest_rating
FROM o JOIN n ON o.hospital = n.hospital
WHERE o.previous_rating IS DISTINCT FROM n.latest_rating
