-- Up to 500 documents of 2026-03-03 00:00 to 01:00 UTC, newest first, then by id.
SELECT row_number() OVER (ORDER BY ts DESC, doc_id) AS rank, doc_id, ts, docker.name AS container_name,
       docker.image AS container_image, message
FROM container_logs
WHERE ts >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-03 01:00:00+00'
ORDER BY ts DESC, doc_id LIMIT 500
