WITH w AS (SELECT MAX(collection_week) AS latest FROM hospital_beds),
p AS (SELECT MAX(collection_week) AS prev FROM hospital_beds, w WHERE collection_week < w.latest),
n AS (SELECT hospital, covid_beds FROM hospital_beds, w WHERE collection_week = w.latest),
o AS (SELECT hospital, covid_beds FROM hospital_beds, p WHERE collection_week = p.prev),
c AS (SELECT n.hospital, ABS(n.covid_beds - o.covid_beds) AS changes FROM n JOIN o ON n.hospital = o.hospital),
j AS (SELECT h.hospital_name, h.longitude, h.latitude, h.address, h.city, h.state, c.changes
      FROM c JOIN hospital h ON h.hospital_pk = c.hospital)
SELECT * FROM j WHERE changes = (SELECT MAX(changes) FROM j)
