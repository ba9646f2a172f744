WITH w AS (SELECT MAX(collection_week) AS latest FROM hospital_beds),
p AS (SELECT MAX(collection_week) AS prev FROM hospital_beds, w WHERE collection_week < w.latest),
o AS (SELECT hospital, MAX(covid_beds) AS covid_beds_previous FROM hospital_beds, p
      WHERE collection_week = p.prev GROUP BY hospital),
n AS (SELECT DISTINCT hospital FROM hospital_beds, w WHERE collection_week = w.latest)
SELECT o.hospital, h.hospital_name, h.state, o.covid_beds_previous
FROM o LEFT JOIN hospital h ON h.hospital_pk = o.hospital
WHERE o.hospital NOT IN (SELECT hospital FROM n)
