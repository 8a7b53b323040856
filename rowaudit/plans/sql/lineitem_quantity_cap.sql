-- lines above a quantity of 40
SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem
WHERE l_quantity IS NOT NULL AND NOT isnan(l_quantity) AND l_quantity > 40
