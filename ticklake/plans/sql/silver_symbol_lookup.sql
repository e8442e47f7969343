SELECT * FROM silver WHERE symbol IN ('ZMKT', '00417', 'MKRAG/W', 'NOSUCH')
