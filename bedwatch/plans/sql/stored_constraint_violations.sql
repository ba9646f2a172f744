SELECT 'hospital' AS table_name, 'null_key' AS check_name,
       (SELECT COUNT(*) FROM hospital WHERE hospital_pk IS NULL) AS violations
UNION ALL SELECT 'hospital', 'duplicate_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM hospital WHERE hospital_pk IS NOT NULL
                                         GROUP BY hospital_pk HAVING COUNT(*) > 1))
UNION ALL SELECT 'hospital', 'bad_longitude',
       (SELECT COUNT(*) FROM hospital WHERE longitude IS NOT NULL AND NOT (longitude > -180 AND longitude < 180))
UNION ALL SELECT 'hospital', 'bad_latitude',
       (SELECT COUNT(*) FROM hospital WHERE latitude IS NOT NULL AND NOT (latitude > -90 AND latitude < 90))
UNION ALL SELECT 'rating', 'duplicate_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM rating GROUP BY id
                                         HAVING COUNT(*) > 1 OR id IS NULL))
UNION ALL SELECT 'rating', 'bad_rating', (SELECT COUNT(*) FROM rating WHERE rating <= 0)
UNION ALL SELECT 'rating', 'unknown_hospital',
       (SELECT COUNT(*) FROM rating r WHERE r.hospital IS NULL
          OR NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = r.hospital))
UNION ALL SELECT 'hospital_beds', 'duplicate_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM hospital_beds GROUP BY hospital, collection_week
                                         HAVING COUNT(*) > 1 OR hospital IS NULL OR collection_week IS NULL))
UNION ALL SELECT 'hospital_beds', 'unknown_hospital',
       (SELECT COUNT(*) FROM hospital_beds b WHERE b.hospital IS NULL
          OR NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = b.hospital))
