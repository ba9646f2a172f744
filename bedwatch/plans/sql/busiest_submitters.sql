SELECT hospital_pk, COUNT(*) AS lines,
       COUNT(*) / (SELECT COUNT(*) FROM capacity_feed)::DOUBLE AS share
FROM capacity_feed
WHERE hospital_pk IS NOT NULL AND hospital_pk <> ''
GROUP BY hospital_pk
ORDER BY lines DESC, hospital_pk
LIMIT 10
