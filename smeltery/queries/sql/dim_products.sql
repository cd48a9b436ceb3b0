SELECT * EXCLUDE (stage) FROM product_dimensions WHERE stage = 'first'
