SELECT hospital, collection_week, column_name, value FROM (
  UNPIVOT (SELECT hospital, collection_week, adult_beds, pediatric_beds, adult_occupied, pediatric_occupied,
                  icu_beds, icu_used, covid_beds, covid_icu_patients FROM hospital_beds)
  ON adult_beds, pediatric_beds, adult_occupied, pediatric_occupied, icu_beds, icu_used, covid_beds,
     covid_icu_patients
  INTO NAME column_name VALUE value)
WHERE value < 0
