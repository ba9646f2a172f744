SELECT h.state, SUM(b.covid_beds) AS covid_beds
FROM hospital_beds b JOIN hospital h ON h.hospital_pk = b.hospital
GROUP BY h.state
