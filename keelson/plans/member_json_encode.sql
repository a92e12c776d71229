-- Member rows as keyed JSON records: keys in declared order, last_modified in epoch milliseconds.
SELECT CAST(id AS VARCHAR) AS key,
       CAST(json_object('id', id, 'firstName', firstName, 'lastName', lastName, 'gender', gender, 'phone', phone,
                        'maritalStatus', maritalStatus, 'teamId', teamId, 'age', age, 'role', role,
                        'last_modified', epoch_us(last_modified) // 1000) AS VARCHAR) AS value
FROM member_rows
