WITH link_years AS (
  SELECT *, coalesce(end_date, 'infinity') AS until, unnest(range(1975, 2024))::INT AS report_year
  FROM process_holders
  WHERE link_kind = 'holder' AND process_id IS NOT NULL AND person_id IS NOT NULL AND start_date IS NOT NULL
), holdings AS (
  SELECT person_id, process_id, report_year,
    bool_or(start_date <= make_date(report_year, 12, 31) AND make_date(report_year, 12, 31) < until) AS now,
    bool_or(start_date <= make_date(report_year - 1, 12, 31)
            AND make_date(report_year - 1, 12, 31) < until) AS earlier
  FROM link_years GROUP BY ALL
)
SELECT person_id, report_year, count(*) FILTER (now) AS held,
  count(*) FILTER (now AND NOT earlier) AS gained, count(*) FILTER (earlier AND NOT now) AS lost
FROM holdings WHERE now OR earlier GROUP BY ALL
