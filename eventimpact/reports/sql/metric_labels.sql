SELECT * EXCLUDE (display_name, currency, team_avg_variation) FROM race_analysis_report
