WITH RECURSIVE links AS (
    SELECT origin_airport AS origin, destination_airport AS destination, count(*) AS flown
    FROM flights
    WHERE cancelled = 0
        AND origin_airport IN (SELECT iata_code FROM airports)
        AND destination_airport IN (SELECT iata_code FROM airports)
    GROUP BY ALL
),
hub AS (
    SELECT origin FROM links GROUP BY origin ORDER BY sum(flown) DESC, origin LIMIT 1
),
walks AS (
    SELECT origin AS code, 0 AS hops FROM hub
    UNION
    SELECT destination, hops + 1
    FROM walks JOIN links ON origin = code
    WHERE hops < (SELECT count(*) FROM airports)
),
nearest AS (
    SELECT code, min(hops) AS hops FROM walks GROUP BY code
)
SELECT
    a.iata_code,
    n.hops,
    (
        SELECT min(l.origin)
        FROM links l JOIN nearest stop ON stop.code = l.origin
        WHERE l.destination = a.iata_code AND stop.hops = n.hops - 1
    ) AS via
FROM airports a
LEFT JOIN nearest n ON n.code = a.iata_code
