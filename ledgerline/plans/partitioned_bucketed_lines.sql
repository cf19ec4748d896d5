-- Every sale line unchanged.
SELECT * FROM tml_dtl
