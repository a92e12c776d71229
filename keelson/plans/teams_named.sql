-- Teams whose name is exactly 'Norvale otters'.
SELECT * FROM team_rows WHERE name = 'Norvale otters'
