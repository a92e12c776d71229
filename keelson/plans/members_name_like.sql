-- Members whose last name matches LIKE 'Ka%', case-sensitively.
SELECT * FROM member_rows WHERE lastName LIKE 'Ka%'
