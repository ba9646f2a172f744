SELECT (hospital_name IS NOT NULL OR address IS NOT NULL OR city IS NOT NULL OR zip IS NOT NULL
        OR fips_code IS NOT NULL OR longitude IS NOT NULL OR latitude IS NOT NULL) AS has_capacity,
       (type IS NOT NULL OR ownership IS NOT NULL OR emergency_services IS NOT NULL
        OR county_name IS NOT NULL OR state IS NOT NULL) AS has_quality,
       COUNT(*) AS hospitals
FROM hospital
GROUP BY ALL
