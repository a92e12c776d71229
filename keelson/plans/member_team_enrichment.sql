-- Adult members paired with US addresses of the same key within 30 s, full-outer-joined to teams of that key within 50 s.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode(key) AS k, decode(value) AS v
  FROM producer_log WHERE topic IN ('Member', 'Address', 'Team') AND value IS NOT NULL
), o AS (
  SELECT *, CASE WHEN regexp_full_match(k, '-?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS key
  FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), m AS (
  SELECT key, "timestamp" AS mts, {'id': CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END, 'firstname': CASE WHEN json_type(v, '$.firstname') = 'VARCHAR' THEN json_extract_string(v, '$.firstname') END, 'lastname': CASE WHEN json_type(v, '$.lastname') = 'VARCHAR' THEN json_extract_string(v, '$.lastname') END, 'gender': CASE WHEN json_type(v, '$.gender') = 'VARCHAR' THEN json_extract_string(v, '$.gender') END, 'phone': CASE WHEN json_type(v, '$.phone') = 'VARCHAR' THEN json_extract_string(v, '$.phone') END, 'maritalStatus': CASE WHEN json_type(v, '$.maritalStatus') = 'VARCHAR' THEN json_extract_string(v, '$.maritalStatus') END, 'teamId': CASE WHEN json_type(v, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.teamId') AS BIGINT) END, 'age': CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.age') AS INTEGER) END, 'role': CASE WHEN json_type(v, '$.role') = 'VARCHAR' THEN json_extract_string(v, '$.role') END} AS member FROM o WHERE topic = 'Member'
), mm AS (SELECT * FROM m WHERE member.age > 18
), a AS (
  SELECT key, "timestamp" AS ats, {'id': CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END, 'streetName': CASE WHEN json_type(v, '$.streetName') = 'VARCHAR' THEN json_extract_string(v, '$.streetName') END, 'streetAddress': CASE WHEN json_type(v, '$.streetAddress') = 'VARCHAR' THEN json_extract_string(v, '$.streetAddress') END, 'city': CASE WHEN json_type(v, '$.city') = 'VARCHAR' THEN json_extract_string(v, '$.city') END, 'state': CASE WHEN json_type(v, '$.state') = 'VARCHAR' THEN json_extract_string(v, '$.state') END, 'country': CASE WHEN json_type(v, '$.country') = 'VARCHAR' THEN json_extract_string(v, '$.country') END} AS address FROM o WHERE topic = 'Address'
), aa AS (SELECT * FROM a WHERE address.country = 'USA'
), t AS (
  SELECT key, "timestamp" AS tts, {'id': CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END, 'name': CASE WHEN json_type(v, '$.name') = 'VARCHAR' THEN json_extract_string(v, '$.name') END} AS team FROM o WHERE topic = 'Team'
), p AS (
  SELECT mm.key, mm.member, aa.address, greatest(mm.mts, aa.ats) AS pts
  FROM mm JOIN aa ON mm.key = aa.key AND aa.ats BETWEEN mm.mts - INTERVAL 30 SECOND AND mm.mts + INTERVAL 30 SECOND
)
SELECT coalesce(p.key, t.key) AS key, p.member, p.address, t.team,
       greatest(coalesce(p.pts, t.tts), coalesce(t.tts, p.pts)) AS ts
FROM p FULL OUTER JOIN t ON p.key = t.key AND t.tts BETWEEN p.pts - INTERVAL 50 SECOND AND p.pts + INTERVAL 50 SECOND
