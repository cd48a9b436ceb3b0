SELECT * EXCLUDE (stage) FROM product_versions WHERE stage = 'merged'
