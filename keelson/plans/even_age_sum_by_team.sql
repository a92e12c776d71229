-- Sum of even ages per team.
SELECT teamId AS team_id, CAST(sum(age) AS BIGINT) AS age_sum FROM member_rows WHERE age % 2 = 0 GROUP BY teamId
