-- Container log documents except those from images starting with logstash.
SELECT doc_id, ts, docker.name AS container_name, docker.image AS container_image, stream, message
FROM container_logs WHERE NOT coalesce(regexp_matches(docker.image, '^logstash'), false)
