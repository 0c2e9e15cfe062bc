SELECT domain FROM recovery_primary_merge GROUP BY domain HAVING count(email) = 0
