SELECT plant_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN regr_slope(y, x) < 0 THEN (regr_intercept(y, x) - 40) / -regr_slope(y, x) END AS hours_to_dry
FROM (SELECT plant_id, (epoch_us(reading_taken) - epoch_us(last_watered)) / 3600000000.0 AS x, soil_moisture AS y
      FROM @reading_union u
      WHERE plant_id IS NOT NULL AND soil_moisture IS NOT NULL AND isfinite(soil_moisture)
        AND reading_taken IS NOT NULL AND last_watered IS NOT NULL AND last_watered <= reading_taken) t
GROUP BY plant_id HAVING min(x) < max(x)
