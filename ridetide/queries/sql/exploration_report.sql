SELECT table_name, row_key, unnest(map_keys(cells)) AS measure, unnest(map_values(cells)) AS value
FROM (
    SELECT 'numeric_summary', column_name, MAP {
        'count': count, 'mean': mean, 'std': std, 'min': min,
        'p25': p25, 'p50': p50, 'p75': p75, 'max': max
    }
    FROM ${numeric_summary}
    UNION ALL
    SELECT 'missing_summary', column_name, MAP {'missing_count': missing_count}
    FROM ${missing_summary}
    UNION ALL
    SELECT 'demand_by_hour', hour_of_day::VARCHAR, MAP {'total_rentals': total_rentals}
    FROM ${demand_by_hour}
    UNION ALL
    SELECT 'demand_by_day_of_week', day_of_week::VARCHAR, MAP {'total_rentals': total_rentals}
    FROM ${demand_by_day_of_week}
    UNION ALL
    SELECT 'weekday_vs_weekend_hourly', is_weekend || '|' || hour_of_day, MAP {
        'total_rentals': total_rentals
    }
    FROM ${weekday_vs_weekend_hourly}
    UNION ALL
    SELECT 'seasonal_user_mix', season, MAP {
        'casual_count': casual_count, 'registered_count': registered_count
    }
    FROM ${seasonal_user_mix}
    UNION ALL
    SELECT 'correlation_matrix', x, MAP {y: r}
    FROM ${pairwise_correlations}
    UNION ALL
    SELECT 'casual_vs_registered_hourly', hour_of_day::VARCHAR, MAP {
        'casual_avg': casual_avg, 'registered_avg': registered_avg, 'casual_pct': casual_pct
    }
    FROM ${casual_vs_registered_hourly}
    UNION ALL
    SELECT 'casual_vs_registered_by_day', day_of_week::VARCHAR, MAP {
        'casual_avg': casual_avg, 'registered_avg': registered_avg
    }
    FROM ${casual_vs_registered_by_day}
    UNION ALL
    SELECT 'weather_impact_by_user_type', variable, MAP {
        'casual_corr': casual_corr, 'registered_corr': registered_corr, 'total_corr': total_corr
    }
    FROM ${weather_impact_by_user_type}
    UNION ALL
    SELECT 'temperature_band_by_time_of_day', temp_band || '|' || time_of_day, MAP {
        'total_rentals': total_rentals
    }
    FROM ${temperature_band_by_time_of_day}
) AS reports (table_name, row_key, cells)
