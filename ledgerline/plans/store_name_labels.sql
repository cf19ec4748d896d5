-- Every store with its name after a fixed label.
SELECT SUB_UNIT_NUM_ID, 'Name: ' || SUB_UNIT_NAME AS label FROM sub_unit
