SELECT * FROM erp_cust_az12 WHERE contains(lower(cid), 'n00000101')
