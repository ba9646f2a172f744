WITH releases AS (
    SELECT hospital, day, arg_max(COALESCE(rating, -1), id) AS rating FROM rating GROUP BY hospital, day
)
SELECT b.hospital, b.collection_week,
       h.hospital_name, h.type, h.ownership, h.emergency_services, h.longitude, h.latitude, h.address, h.city,
       h.fips_code, h.county_name, h.state, h.zip,
       b.adult_beds, b.pediatric_beds, b.adult_occupied, b.pediatric_occupied, b.icu_beds, b.icu_used,
       b.covid_beds, b.covid_icu_patients,
       r.day AS rating_day, NULLIF(r.rating, -1) AS rating
FROM hospital_beds b
LEFT JOIN hospital h ON h.hospital_pk = b.hospital
ASOF LEFT JOIN releases r ON r.hospital = b.hospital AND r.day <= b.collection_week
