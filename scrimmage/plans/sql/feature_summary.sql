-- uses: feature_values
SELECT feature, count(value) AS n, count(season) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM unnest(['trailing_3g_avg', 'trailing_5g_avg', 'season_to_date_avg',
             'prior_season_total_points', 'prior_season_games_played', 'prior_season_avg_points']) names(feature)
LEFT JOIN feature_values USING (feature)
GROUP BY ALL
