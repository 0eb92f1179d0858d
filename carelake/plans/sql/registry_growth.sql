-- Providers joining each state per month, without gaps, with running totals.
WITH joined AS (
    SELECT practice_state AS state, npi, CAST(date_trunc('month', min(enumeration_date)) AS DATE) AS month
    FROM npi_records
    WHERE npi IS NOT NULL AND practice_state IS NOT NULL AND enumeration_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT state, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM joined), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM joined GROUP BY state
)
SELECT m.state, m.month,
       (SELECT count(*) FROM joined j WHERE j.state = m.state AND j.month = m.month) AS new_providers,
       (SELECT count(*) FROM joined j WHERE j.state = m.state AND j.month <= m.month
                                        AND j.month > m.month - INTERVAL 12 MONTH) AS new_in_year,
       (SELECT count(*) FROM joined j WHERE j.state = m.state AND j.month <= m.month) AS total_providers
FROM months m
