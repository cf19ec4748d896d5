-- Every inspection row unchanged.
SELECT * FROM inspection
