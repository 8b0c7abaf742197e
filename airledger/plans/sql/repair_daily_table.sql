-- uses: published, published_hours, records, daily
SELECT station, date, year(date)::INT AS year, month(date)::INT AS month, d.avg_aqi, d.min_aqi, d.max_aqi, d.obs_count,
       CASE WHEN p.obs_count IS NULL THEN 'inserted'
            WHEN d.obs_count IS NULL THEN 'deleted'
            WHEN d.avg_aqi = p.avg_aqi AND d.min_aqi = p.min_aqi AND d.max_aqi = p.max_aqi AND d.obs_count = p.obs_count
            THEN 'kept'
            ELSE 'updated' END AS action
FROM daily d FULL JOIN prior_daily p USING (station, date)
