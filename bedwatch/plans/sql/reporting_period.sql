SELECT MIN(collection_week) AS first_week, MAX(collection_week) AS last_week FROM hospital_beds
