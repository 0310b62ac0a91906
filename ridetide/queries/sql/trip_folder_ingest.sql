WITH trips AS ${uploaded_trips}
SELECT * FROM ${hourly_rider_counts} ANTI JOIN ${refused_trip_files} USING (system_id)
