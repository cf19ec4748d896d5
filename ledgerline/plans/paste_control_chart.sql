-- Daily mean paste volume per machine with limits of three standard errors from the spread within days.
WITH v AS ({{spi_feature_vectors}}),
r AS (SELECT DISTINCT i.INSP_ID, i.MACHINE, CAST(i.INSPECT_TIME AS DATE) AS day, v.features[1] AS volume
      FROM inspection i JOIN v USING (INSP_ID)),
m AS (SELECT *, avg(volume) OVER (PARTITION BY MACHINE, day) AS day_mean FROM r),
s AS (SELECT MACHINE, avg(volume) AS centre,
             sqrt(sum((volume - day_mean) ** 2) / nullif(count(*) - count(DISTINCT day), 0)) AS s FROM m GROUP BY MACHINE),
d AS (SELECT MACHINE, day, count(*) AS readings, avg(volume) AS mean FROM r GROUP BY MACHINE, day)
SELECT d.MACHINE, d.day, d.readings, d.mean, s.centre,
       s.centre - 3 * s.s / sqrt(d.readings) AS lower, s.centre + 3 * s.s / sqrt(d.readings) AS upper,
       coalesce(abs(d.mean - s.centre) > 3 * s.s / sqrt(d.readings) + 1e-9, false) AS alarm
FROM d JOIN s ON d.MACHINE IS NOT DISTINCT FROM s.MACHINE
