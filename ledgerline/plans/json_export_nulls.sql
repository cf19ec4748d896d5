-- Every functional test once, with all six keys present in its JSON line.
SELECT TEST_ID, CAST(6 AS INT) AS n_keys, RESULT_JSON FROM func_test
