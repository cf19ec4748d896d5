-- Three header columns of every header row.
SELECT TML_NUM_ID, ORDER_DATE, VIP_NO FROM tml_hdr
