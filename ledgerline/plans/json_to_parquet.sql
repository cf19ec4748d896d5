-- Repair records' serial, defect code and action, unchanged.
SELECT SN, DEFECT_CODE, ACTION FROM fix_rec
