-- Every product row unchanged.
SELECT * FROM product_basic
