SELECT CAST(interviewed_at AS DATE) AS interview_date, lga, count(*) AS submissions,
       count(*) FILTER (WHERE epoch_us(submitted_at) - epoch_us(interviewed_at) >= 86400000000) AS late,
       count(*) FILTER (WHERE epoch_us(submitted_at) - epoch_us(interviewed_at) > 864000000000) AS very_late,
       max(epoch_us(submitted_at) - epoch_us(interviewed_at)) / CAST(3600000000 AS DOUBLE) AS max_delay_hours
FROM submissions GROUP BY CAST(interviewed_at AS DATE), lga
