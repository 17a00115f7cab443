WITH used AS (
    SELECT links.crmid, device_type, count(*) OVER (PARTITION BY device_type) AS customers
    FROM flat_events JOIN links USING (ecid)
    WHERE device_type IS NOT NULL
    GROUP BY links.crmid, device_type
)
SELECT
    a.device_type AS device_a,
    b.device_type AS device_b,
    a.customers AS customers_a,
    b.customers AS customers_b,
    count(*) AS customers_both
FROM used a JOIN used b ON a.crmid = b.crmid AND a.device_type < b.device_type
GROUP BY ALL
