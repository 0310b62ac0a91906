WITH published AS ${latest_runs}
SELECT
    table_name,
    system_id,
    row_key,
    unnest(map_keys(cells)) AS measure,
    unnest(map_values(cells)) AS value
FROM (
    WITH hourly_history AS (FROM published)
    SELECT 'hourly_profile', system_id, hour_of_day::VARCHAR, MAP {
        'avg_total': avg_total, 'avg_casual': avg_casual, 'avg_registered': avg_registered
    }
    FROM ${hourly_profile}
    UNION ALL
    SELECT 'seasonal_split', system_id, season, MAP {
        'position': position, 'total_casual': total_casual, 'total_registered': total_registered,
        'total_rides': total_rides, 'casual_pct': casual_pct
    }
    FROM ${seasonal_split}
    UNION ALL
    SELECT 'temperature_band_demand', system_id, temp_band, MAP {
        'position': position, 'hours': hours,
        'avg_total': avg_total, 'avg_casual': avg_casual, 'avg_registered': avg_registered
    }
    FROM ${temperature_band_demand}
    UNION ALL
    SELECT 'daypart_by_day_type', system_id, time_of_day || '|' || day_type, MAP {
        'position': position, 'avg_total': avg_total, 'hours': hours
    }
    FROM ${daypart_by_day_type}
    UNION ALL
    SELECT 'monthly_trend', system_id, month::VARCHAR, MAP {
        'total_rides': total_rides, 'avg_hourly_rides': avg_hourly_rides,
        'casual_rides': casual_rides, 'registered_rides': registered_rides
    }
    FROM ${monthly_trend}
    UNION ALL
    SELECT 'busiest_hours', system_id, position::VARCHAR, MAP {
        'total_rentals': total_rentals, 'casual_count': casual_count,
        'registered_count': registered_count, 'temp': temp
    }
    FROM ${busiest_hours}
    UNION ALL
    SELECT 'imputation_summary', system_id, weather_quality_flag::VARCHAR, MAP {
        'hours': hours, 'pct_of_year': pct_of_year
    }
    FROM ${imputation_summary}
    UNION ALL
    SELECT 'day_category_demand', system_id, day_category, MAP {
        'position': position, 'hours': hours,
        'avg_total': avg_total, 'avg_casual': avg_casual, 'avg_registered': avg_registered
    }
    FROM ${day_category_demand}
) AS reports (table_name, system_id, row_key, cells)
