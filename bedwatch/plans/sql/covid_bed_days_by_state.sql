SELECT state, covid_bed_days FROM (
  SELECT h.state, 7 * SUM(b.covid_beds) AS covid_bed_days
  FROM hospital_beds b JOIN hospital h ON h.hospital_pk = b.hospital
  GROUP BY h.state)
WHERE state IS NOT NULL AND covid_bed_days IS NOT NULL
