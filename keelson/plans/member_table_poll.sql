-- Member rows past the cursor (2026-03-03 12:00:00 UTC, 0) and before 2026-03-04 12:00:00 UTC.
SELECT * FROM member_rows
WHERE (last_modified > TIMESTAMPTZ '2026-03-03 12:00:00+00'
       OR (last_modified = TIMESTAMPTZ '2026-03-03 12:00:00+00' AND id > 0))
  AND last_modified < TIMESTAMPTZ '2026-03-04 12:00:00+00'
