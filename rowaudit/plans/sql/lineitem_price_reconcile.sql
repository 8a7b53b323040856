-- lines whose price differs from quantity x retail price by more than 0.02
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey,
       CAST(round(CAST(CAST(l.l_quantity * p.p_retailprice AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS expected_price,
       CAST(round(CAST(CAST(l.l_extendedprice - l.l_quantity * p.p_retailprice AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS variance
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
WHERE NOT isnan(l.l_extendedprice) AND NOT isnan(l.l_quantity) AND NOT isnan(p.p_retailprice)
  AND abs(l.l_extendedprice - (l.l_quantity * p.p_retailprice)) > 0.02
