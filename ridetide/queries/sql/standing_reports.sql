SELECT * EXCLUDE (reports) FROM ${first_report_per_hour}
